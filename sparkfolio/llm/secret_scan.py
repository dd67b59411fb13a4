"""Secrets in texts: known forms by pattern, other random strings by two character models.

Both models give the probability of each character after the one before, one learned from random
strings, one from ordinary identifiers. A long token is reported when the random model explains it
better by a margin. Everything runs on column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds of spans in their order: pattern, group whose length counts, and its least length.
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
#: Long tokens with a letter are judged by the models.
TOKEN = r"(?<![A-Za-z0-9+/_.=-])(?=[+/_.=0-9-]*[A-Za-z])[A-Za-z0-9+/_.=-]{16,}"
#: Natural log of how much likelier a token must be as a random string.
MARGIN = 12.0
#: Different labelled tokens that train each model at most, chosen by hash.
LABELLED_TOKENS = 20_000


def _spans(text: Column, pattern: str, group: int, least: int, kind: str) -> Column:
    """Matches as ``struct<start, rank, kind, end>`` in code points; a match whose group is too short is dropped."""
    all_ = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.when(F.size(all_) > 0, F.arrays_zip(F.transform(all_, F.length).alias("m"), F.transform(F.slice(F.split(text, pattern), 1, F.size(all_)), F.length).alias("gap"), F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("g")))
    rank = [*FORMS, "random"].index(kind)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["m"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part["g"] >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    none = F.expr("cast(array() as array<struct<start: int, rank: int, kind: string, end: int>>)")
    return F.coalesce(F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda s: s["found"]), none)


def learn_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, from ``samples(token, random)``.

    The result has one number for each pair of ``ALPHABET``, however many samples there are. Null
    tokens and labels are left out; without samples all ratios are 0. Ordinary tokens count a second time
    in capitals, which are rare in texts but no sign of a secret.
    """
    n = len(ALPHABET)
    samples = samples.select("token", "random").union(samples.where("not random").select(F.upper("token"), "random"))
    chars = samples.where("token is not null and random is not null").select("random", F.split("token", "").alias("c"))
    pairs = chars.select("random", F.explode(F.arrays_zip(F.expr("slice(c, 1, greatest(size(c) - 1, 0))").alias("a"), F.expr("slice(c, 2, greatest(size(c) - 1, 0))").alias("b"))).alias("p"))
    place = lambda c: F.instr(F.lit(ALPHABET), F.col(f"p.{c}")) - 1
    counts = pairs.select("random", place("a").alias("a"), place("b").alias("b")).where("a >= 0 and b >= 0").groupBy("random", "a", "b").count().collect()
    table = {True: [[0.5] * n for _ in range(n)], False: [[0.5] * n for _ in range(n)]}
    for random, a, b, count in counts:
        table[random][a][b] += count
    log = {k: [[math.log(v / sum(row)) for v in row] for row in rows] for k, rows in table.items()}
    return [log[True][a][b] - log[False][a][b] for a in range(n) for b in range(n)]


def _ratio(token: Column, model: list[float]) -> Column:
    """Log-likelihood ratio of a whole token."""
    table = F.split(F.lit(",".join(f"{v:.5f}" for v in model)), ",").cast("array<double>")
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def add(state: Column, at: Column) -> Column:
        known = (state["last"] >= 0) & (at >= 0)
        return F.struct(at.alias("last"), (state["sum"] + F.when(known, F.get(table, state["last"] * len(ALPHABET) + at)).otherwise(0.0)).alias("sum"))

    return F.aggregate(places, start, add, lambda s: s["sum"])


def find_secrets(docs: DataFrame, model: list[float]) -> DataFrame:
    """The rows of ``docs(text, ...)`` with ``secrets``, an array of ``(start, rank, kind, end)`` by start.

    Positions count code points, ``end`` is exclusive. Kinds are those of ``FORMS`` and ``random``, which
    never overlaps the others. Null and empty texts have none. A column named ``secrets`` is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*(_spans(text, *form, kind) for kind, form in FORMS.items()))
    docs = docs.withColumn("secrets", known)
    more = F.filter(_spans(text, TOKEN, 0, 16, "random"), lambda s: _ratio(F.substring(text, s["start"] + 1, s["end"] - s["start"]), model) > MARGIN)
    apart = F.filter(more, lambda s: ~F.exists("secrets", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return docs.withColumn("secrets", F.array_sort(F.concat("secrets", F.when(text.rlike(TOKEN), apart).otherwise(F.slice("secrets", 1, 0)))))


def labelled_tokens(docs: DataFrame) -> DataFrame:
    """Training samples ``(token, random)``: values that the known forms catch, and long ordinary words.

    Each token counts once however often it occurs, so that a few frequent words don't fill the sample.
    """
    text = F.coalesce("text", F.lit(""))
    caught = [F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) for pattern, group, _ in FORMS.values()]
    random = docs.select(F.explode(F.concat(*caught)).alias("token")).where("length(token) >= 16")
    plain = docs.select(F.explode(F.regexp_extract_all(text, F.lit(r"(?<!\S)[A-Za-z_.-]{8,}(?!\S)"), F.lit(0))).alias("token"))
    pick = lambda rows, label: rows.distinct().orderBy(F.xxhash64("token"), "token").limit(LABELLED_TOKENS).withColumn("random", F.lit(label))
    return pick(random, True).union(pick(plain, False))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets lie in every document, with counts by kind and a checksum of the known forms."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, learn_models(labelled_tokens(docs))).select("doc_id", "secrets")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.expr(f"filter(secrets, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}") for kind in FORMS]
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts, F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
