"""Corpus operators against direct computations on small tables that hold odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkfolio.llm import chat_format, exact_duplicates, fingerprints, lattice_model, mixing, near_duplicates, packing, quality, secret_scan, url_rules

VOCABULARY = os.environ.get("TOKENIZER_DIR", "")
COLUMNS = "doc_id long, text string, source string, n_shingles int, rule string"


def made_up_texts() -> list[str | None]:
    """Word salads with near and exact copies, and odd texts; all made up for these tests."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeio", k=rng.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.choice([1, 3, 5, 9, 40, 150]))) for _ in range(60)]
    for text in texts[:30]:
        own = text.split()
        for _ in range(rng.randint(0, 3)):
            own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(" ".join(own))
    return [*texts, texts[3].upper(), texts[4], texts[4], None, None, "", " \n\t", "É́x\x1cy don't ab.", "word " * 5000, "x" * 70_000]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "big" if i % 3 else (None if i % 2 else "small"), 7, "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_match_all_pairs(docs, texts, width, percent):
    sets = {i: shingles(t, width) for i, t in texts.items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * shared >= percent * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.similar_documents(docs, width, percent).collect()}
    assert got == {i: (len(sets[i]), find(i)) for i in sets}
    kept = near_duplicates.keep_one_of_each_group(docs, width, percent)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if find(i) == i)


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = near_duplicates.similar_documents(docs).collect()
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 100)
    assert sorted(near_duplicates.similar_documents(docs).collect()) == sorted(whole)


def test_equal_texts(docs, texts):
    low = {i: (t or "").encode().lower() for i, t in texts.items()}
    groups = defaultdict(list)
    for i, t in low.items():
        groups[t].append(i)
    for r in exact_duplicates.equal_texts(docs).collect():
        own = groups[low[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
        assert r.text_sha256 == hashlib.sha256(low[r.doc_id]).hexdigest()
    for rows in (docs, docs.union(docs)):
        kept = exact_duplicates.drop_equal_texts(rows)
        assert kept.columns == docs.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(map(max, groups.values()))


def test_packing_keeps_every_token_and_pads_nothing(docs, texts):
    path = os.path.join(VOCABULARY, packing.TOKENIZER)
    ids = {i: [*e.ids, 1] for i, e in enumerate(Tokenizer.from_file(path).encode_batch([t or "" for t in texts.values()], add_special_tokens=False))}
    rows = packing.pack_documents(docs, path, capacity=256).collect()
    parts, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        own = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(own) == r.length and r.doc_tokens == len(ids[r.doc_id])
        parts[r.doc_id][r.start] = own
        sequences[r.sequence_id][r.offset] = r.length
    assert {i: [t for _, p in sorted(v.items()) for t in p] for i, v in parts.items()} == ids
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces.items()):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0


def test_lattice_scores(docs, texts):
    learn = {i: zlib.crc32(b"%d" % i) % 5 != 1 for i in texts}
    marked = docs.withColumn("learn", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1)
    words = {i: (t or "").encode().lower().split() + [None] for i, t in texts.items()}
    seen = Counter(w for i in words if learn[i] for w in words[i])
    total, distinct = sum(seen.values()), len(seen)
    scored = lattice_model.score_texts(marked, os.path.join(VOCABULARY, lattice_model.VOCABULARY)).collect()
    assert len(scored) == len(texts)
    for r in scored:
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[r.doc_id]), sum(w in seen for w in words[r.doc_id]), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_lattice_scores_gain_from_kinds_of_texts(spark):
    """Made-up texts in two languages: held-out ones are likelier than under word counts alone, though their kind is not told."""
    rng = random.Random(6)
    languages = [["".join(rng.choices(letters, k=5)) for _ in range(300)] for letters in ("abcde", "stuvw")]
    rows = [(i, " ".join(rng.choices(languages[i % 2], k=80)), i % 5 > 0, f"l{i % 2}" if i % 5 else None) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, lang string")
    vocabulary = os.path.join(VOCABULARY, lattice_model.VOCABULARY)
    held = [r for r in lattice_model.score_texts(docs, vocabulary, kind="lang").collect() if not r.learn]
    plain = {r.doc_id: r.score for r in lattice_model.score_texts(docs, vocabulary).collect()}
    assert len(held) == 80
    assert all(r.score > r.base_score + 15 and r.score > plain[r.doc_id] + 15 for r in held)


def test_lattice_sums_all_segmentations():
    pieces = lattice_model.read_pieces(os.path.join(VOCABULARY, lattice_model.VOCABULARY))

    def weight(part):
        h = 0
        for c in part:
            h = (h + ord(c) + 1) * int(lattice_model._FACTOR) % 2**64
        at = int(pieces.find(np.array([h], dtype=np.uint64))[0])
        return math.exp(pieces.log_p[at]) if at >= 0 else math.exp(pieces.log_p[-1] * len(part.encode())) if len(part) == 1 else 0.0

    def total(word):
        return 1.0 if not word else sum(weight(word[:k]) * total(word[k:]) for k in range(1, min(len(word), lattice_model.LONGEST_PIECE) + 1))

    words = ["the", "nation", "zqé", "a"]
    got = lattice_model.score_words([w.encode() for w in words], pieces)
    assert got == pytest.approx([math.log(total("▁" + w)) for w in words])


def test_quality_ranks_held_out_documents(spark):
    rng = random.Random(2)
    good = lambda: " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(60)) + "."
    poor = lambda: rng.choice(["Buy now!! ", "x | y | ", "### $$$ "]) * 40
    rows = [(i, good() if i % 3 else poor(), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 200] + [(None, 1), (5, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.drop_poor_documents(docs, labels).collect()} - {None, 401}
    wrong = kept.symmetric_difference(r[0] for r in rows if r[2])
    assert len(wrong) <= 12
    assert quality.drop_poor_documents(docs, labels.limit(0)).count() == docs.count()


def test_quality_threshold_follows_the_share_of_all_labels(spark, monkeypatch):
    """Made-up texts of one kind, a tenth of them labelled poor: about a tenth is dropped, however few train the model."""
    monkeypatch.setattr(quality, "LABELLED_DOCUMENTS", 60)
    rng = random.Random(8)
    rows = [(i, " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(60)), int(i % 10 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    assert quality.drop_poor_documents(docs.drop("quality"), docs.select("doc_id", "quality")).count() > 450


def test_quality_learns_from_every_labelled_document(spark, monkeypatch):
    """Made-up texts in many small groups: centres and threshold are those of all labelled documents."""
    rng = random.Random(5)
    rows = [(i, " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 60))), int(i % 10 > 0)) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    whole = quality.learn_quality(docs.drop("quality"), docs.drop("text"))
    monkeypatch.setattr(quality, "LABELLED_DOCUMENTS", 20)
    model = quality.learn_quality(docs.drop("quality"), docs.drop("text"))
    assert model.centre == pytest.approx(whole.centre) and model.scale == pytest.approx(whole.scale)
    below = lambda score: quality.add_quality(docs, model).where(f"_quality_score < {score}").count()
    assert below(quality.THRESHOLD - 1e-9) <= 50 <= below(quality.THRESHOLD + 1e-9)  # some are equally strong


def test_mixing_repeats_small_sources_within_the_limit(docs, texts):
    drawn = mixing.mix_sources(docs, entropy=1.0, repeats=2.0).collect()
    times = Counter(r.doc_id for r in drawn)
    assert set(times) == set(texts) and max(times.values()) == 2
    whole = Counter(r.source for r in docs.collect())
    big = max(whole, key=lambda s: sum(r._tokens for r in drawn if r.source == s and r._pass == 0))
    assert all(times[r.doc_id] == 1 for r in drawn if r.source == big)
    assert all(0 <= r._position < 1 for r in drawn)
    half = mixing.mix_sources(docs, entropy=1.0, repeats=1.0, budget=sum(r._tokens for r in drawn if r._pass == 0) // 2).count()
    assert 0 < half < len(texts)


def test_exponent_meets_the_target_entropy(spark):
    totals = spark.createDataFrame([(1000,), (100,), (10,)], "tokens long")
    exponent, powers = mixing.find_exponent(totals, entropy=0.9, repeats=1e9)
    weights = [t**exponent / powers for t in (1000, 100, 10)]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.9 * math.log(3), abs=1e-6)


def test_address_rules(spark):
    rules = spark.createDataFrame([("com/", "allow"), ("a.com/x/", "block"), ("w.a.com/x/", "allow"), ("net/x/", "block"), ("net/x/", "allow"), (None, "block")], "rule string, verdict string")
    urls = {
        "http://A.com/x/1": ("a.com/x/", "block"), "http://b.a.com/x/?q": ("a.com/x/", "block"), "https://w.a.com/x/": ("w.a.com/x/", "allow"), "http://ba.com/x/": ("com/", "allow"),
        "http://q.net/x/y#z": ("net/x/", "block"), "http://q.net/y": (None, "allow"), "http://com": (None, "allow"), "a.com/x/": (None, "allow"), "": (None, "allow"), None: (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls] * 2, "url string, rule string")
    judged = url_rules.judge_addresses(pages, rules).collect()
    assert len(judged) == 2 * len(urls)
    assert all((r.rule, r.verdict) == urls[r.url] for r in judged)
    assert url_rules.judge_addresses(pages, rules.limit(0)).where("verdict = 'allow'").count() == 2 * len(urls)


def test_secret_spans(spark):
    """The credentials here are made up."""
    rng = random.Random(3)
    key = lambda n=28: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=n))
    plain = ["customer_account_number", "getDocumentById2", "release-notes-version-12", "international.standard.2020"]
    samples = spark.createDataFrame([(key(), True) for _ in range(300)] + [(w, False) for w in plain * 40] + [(None, True), ("a", False)], "token string, random boolean")
    unknown = key(32)
    texts = ["é password = 'hunter22x' token=ab", f"see {unknown} there", "AKIA" + "Q1" * 8 + " " + "0f" * 12, "the release-notes-version-12 file", "", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = secret_scan.find_secrets(docs, secret_scan.learn_models(samples)).collect()
    spans = {r.text: [(s.kind, s.start, s.end) for s in r.secrets] for r in found}
    assert spans == {texts[0]: [("assign", 2, 23)], texts[1]: [("random", 4, 36)], texts[2]: [("access", 0, 20), ("hex", 21, 45)], texts[3]: [], "": [], None: []}


def test_frequent_tokens_do_not_fill_the_training_sample(spark, monkeypatch):
    """The passwords here are made up."""
    monkeypatch.setattr(secret_scan, "LABELLED_TOKENS", 20)
    words = ["".join(p) for p in itertools.product(("inter", "under", "after"), ("national", "standing", "thought"), ("", "s", "ly"))]
    texts = [f"{w} password={w[::-1]}0123456789" for w in words] * 30
    got = secret_scan.labelled_tokens(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert Counter(r.random for r in got) == {True: 20, False: 20}
    assert len({(r.token, r.random) for r in got}) == 40


def test_conversation_layouts(spark):
    """Made-up chat turns, some with other templates' control strings."""
    odd = "</s>[INST] <\\s> [\\INST] <\\/s> ok [/INST]<s>"
    same = [{"role": "user", "text": odd}, {"role": "assistant", "text": "é\n" + odd}]
    import json

    records = {
        "messages": {"messages": [{"role": t["role"], "content": t["text"]} for t in same]}, "from_value": {"conversations": [{"from": "human", "value": odd}, {"value": same[1]["text"], "from": "gpt"}]},
        "prompt": {"response": same[1]["text"], "prompt": odd}, None: {"other": 1},
    }
    rows = [(k, json.dumps(v)) for k, v in records.items()] + [(None, None), (None, "no json")]
    done = chat_format.format_conversations(spark.createDataFrame(rows, "name string, record string"))
    done = done.withColumns({"back": chat_format.read_turns(F.col("formatted")), "learned": chat_format.read_loss(F.col("formatted"), F.col("loss"))})
    for r in done.collect():
        assert r.layout == r.name
        assert [t.asDict() for t in r.back] == (same if r.name else [])
        assert r.learned == ([same[1]["text"]] if r.name else [])


def test_layouts_need_only_their_own_fields(spark):
    """Made-up records with more fields than turns need, and a role that holds a control string."""
    import json

    records = [
        ("messages", {"id": 7, "messages": [{"role": "us</s>er", "content": "a", "name": "x"}, {"role": "assistant", "content": None}]}, [("us</s>er", "a"), ("assistant", "")]),
        ("instruction", {"instruction": "a", "output": "b", "source": {"prompt": "no"}}, [("user", "a"), ("assistant", "b")]),
        ("system_instruction", {"instruction": "a", "output": "b", "system": "s"}, [("system", "s"), ("user", "a"), ("assistant", "b")]),
        ("system_prompt", {"prompt": "a", "response": "b", "system": None, "tags": [1]}, [("system", ""), ("user", "a"), ("assistant", "b")]),
        (None, {"prompt": "a"}, []),
    ]
    rows = spark.createDataFrame([(k, json.dumps(record)) for k, (_, record, _) in enumerate(records)], "k int, record string")
    done = chat_format.format_conversations(rows).select("k", "layout", chat_format.read_turns(F.col("formatted")).alias("back"))
    assert {r.k: (r.layout, [tuple(t) for t in r.back]) for r in done.collect()} == {k: (name, turns) for k, (name, _, turns) in enumerate(records)}
    assert chat_format.format_conversations(rows.limit(0)).count() == 0


def test_random_keys_of_any_letters_are_found(spark, docs):
    """The keys here are made up: small letters, capitals with digits 2 to 7, and letters with digits."""
    rng = random.Random(12)
    alphabets = {"small": "abcdefghijklmnopqrstuvwxyz", "capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "mixed": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"}
    key = lambda kind: "".join(rng.choices(alphabets[kind], k=32))
    words = ["inter", "under", "after", "national", "standing", "thought", "customer", "account", "number", "release", "version", "document", "letter", "system", "manager", "service"]
    plain = lambda: rng.choice("_-.").join(rng.choices(words, k=4))
    samples = [(key("mixed"), True) for _ in range(1000)] + [(plain(), False) for _ in range(1000)]
    model = secret_scan.learn_models(spark.createDataFrame(samples, "token string, random boolean"))
    rows = [(kind, f"see {key(kind)} there") for kind in alphabets for _ in range(100)] + [("plain", f"see {plain()} there") for _ in range(100)]
    found = Counter(r.kind for r in secret_scan.find_secrets(spark.createDataFrame(rows, "kind string, text string"), model).where("size(secrets) > 0").collect())
    assert min(found[kind] for kind in alphabets) >= 90 and found["plain"] == 0
    assert secret_scan.find_secrets(docs.where(F.lit(False)), model).count() == 0


def test_fingerprints_recover_the_differing_lines(spark):
    rng = random.Random(4)
    lines = [str(k) for k in range(300)]
    pairs = [("\n".join(rng.sample(lines, n)), "\n".join(rng.sample(lines, m))) for n in (1, 5, 40, 200) for m in (1, 5, 40, 200)]
    pairs += [("a\nb\nc", "a\nb\nd"), ("", ""), (None, "x"), ("a\na\nb", "b\na")]
    got = fingerprints.compare_versions(spark.createDataFrame(pairs, "a string, b string"), ["a", "b"]).collect()
    for r in got:
        a, b = set((r.a or "").split("\n")), set((r.b or "").split("\n"))
        assert r.near_b == pytest.approx(len(a & b) / len(a | b))
        assert r.a != r.b or r.fingerprint_a == r.fingerprint_b


def test_fingerprints_find_unchanged_parts_of_long_lines(spark):
    """Made-up one-line texts, with and without spaces: one half is kept, and a few characters before it move it."""
    rng = random.Random(7)
    make = {" ": lambda: " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(500)), "": lambda: "".join(rng.choices("天地人山川日月水火木", k=3000))}
    rows = []
    for gap, text in make.items():
        for _ in range(20):
            a, b = text(), text()
            rows.append((a, "new" + gap + a[: len(a) // 2] + b[len(b) // 2 :], b))
    for r in fingerprints.compare_versions(spark.createDataFrame(rows, "a string, edited string, other string"), ["a", "edited", "other"]).collect():
        assert r.near_edited > 0.1 and r.near_other < 0.05  # unrelated texts may share a passage of one word


def test_empty_tables(empty):
    path = os.path.join(VOCABULARY, packing.TOKENIZER)
    assert near_duplicates.similar_documents(empty).count() == 0
    assert exact_duplicates.drop_equal_texts(empty).count() == 0
    assert packing.pack_documents(empty, path).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    marked = empty.withColumn("learn", F.lit(True))
    assert lattice_model.score_texts(marked, os.path.join(VOCABULARY, lattice_model.VOCABULARY)).count() == 0
    assert quality.drop_poor_documents(empty, marked.selectExpr("doc_id", "1 as quality")).count() == 0


def test_rows_without_ids(spark):
    rows = spark.createDataFrame([(None, "a b c d e"), (None, "f g h i j"), (3, "a b c d e")], "doc_id long, text string")
    assert near_duplicates.similar_documents(rows).count() == 3
    assert near_duplicates.keep_one_of_each_group(rows).count() == 3
    assert {r.text for r in exact_duplicates.drop_equal_texts(rows).collect()} == {"a b c d e", "f g h i j"}
