"""Conversations in any known JSON layout, turned into canonical turns and one training text.

The nested field paths of a record that carry roles and texts are hashed; the hash selects the layout's
mapping, a plain expression that reads them. Other fields, such as ids and sources, don't matter. The training text marks every turn, escapes control strings
inside texts so that they can be restored, and comes with the spans that count towards the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURNS = "array<struct<role: string, text: string>>"
#: By layout, in the order in which they are tried: the field paths it needs, and how ``v``, the parsed record, becomes turns.
LAYOUTS = {
    "messages": (
        ("messages[0].role", "messages[0].content"),
        "transform(variant_get(v, '$.messages', 'array<struct<role: string, content: string>>'), m -> named_struct('role', m.role, 'text', m.content))",
    ),
    "from_value": (
        ("conversations[0].from", "conversations[0].value"),
        "transform(variant_get(v, '$.conversations', 'array<struct<from: string, value: string>>'), "
        "m -> named_struct('role', CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END, 'text', m.value))",
    ),
    "system_prompt": (
        ("system", "prompt", "response"),
        "array(named_struct('role', 'system', 'text', variant_get(v, '$.system', 'string')), named_struct('role', 'user', 'text', variant_get(v, '$.prompt', 'string')), "
        "named_struct('role', 'assistant', 'text', variant_get(v, '$.response', 'string')))",
    ),
    "prompt": (
        ("prompt", "response"),
        "array(named_struct('role', 'user', 'text', variant_get(v, '$.prompt', 'string')), named_struct('role', 'assistant', 'text', variant_get(v, '$.response', 'string')))",
    ),
    "system_instruction": (
        ("system", "instruction", "output"),
        "array(named_struct('role', 'system', 'text', variant_get(v, '$.system', 'string')), named_struct('role', 'user', 'text', variant_get(v, '$.instruction', 'string')), "
        "named_struct('role', 'assistant', 'text', variant_get(v, '$.output', 'string')))",
    ),
    "instruction": (
        ("instruction", "output"),
        "array(named_struct('role', 'user', 'text', variant_get(v, '$.instruction', 'string')), named_struct('role', 'assistant', 'text', variant_get(v, '$.output', 'string')))",
    ),
}
#: Strings that chat templates give a meaning: an escaped one has a backslash after its bracket.
_CONTROL = r"(/?(?:s>|INST\]|SYS\]))"


def fingerprint(record: Column, paths: tuple[str, ...]) -> Column:
    """Hash of those of the nested field paths that a parsed record has; values and their types don't matter."""
    present = [F.when(F.variant_get(record, f"$.{path}", "variant").isNotNull(), F.lit(path)) for path in paths]
    return F.xxhash64(F.array_compact(F.array(*present)))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def read_turns(formatted: Column) -> Column:
    """The turns of a training text, as they were before formatting."""
    turn = r"(?s)<s>([^\n]*)\n(.*?)</s>"
    both = F.arrays_zip(F.regexp_extract_all(formatted, F.lit(turn), F.lit(1)).alias("role"), F.regexp_extract_all(formatted, F.lit(turn), F.lit(2)).alias("text"))
    return F.transform(both, lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["text"]).alias("text")))


def read_loss(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))


def format_conversations(records: DataFrame) -> DataFrame:
    """The rows of ``records(record, ...)``, each a JSON text, with ``layout``, ``turns``, ``formatted`` and ``loss``.

    ``loss`` holds the spans of assistant texts in ``formatted``, in code points, ends exclusive. A
    null role or text counts as empty; line breaks in a role become spaces. A record that is null, no
    JSON or of no known layout has a null layout, no turns and an empty text. Columns named like the
    new ones are replaced.
    """
    parsed = records.withColumn("_record", F.try_parse_json("record"))
    layout, turns = F.lit(None).cast("string"), F.expr(f"cast(array() as {_TURNS})")
    for name, (paths, mapping) in reversed(LAYOUTS.items()):
        same = fingerprint(F.col("_record"), paths) == F.xxhash64(F.array(*map(F.lit, paths)))
        layout = F.when(same, F.lit(name)).otherwise(layout)
        turns = F.when(same, F.expr(mapping.replace("(v,", "(_record,"))).otherwise(turns)
    clean = lambda t: F.struct(F.translate(F.coalesce(t["role"], F.lit("")), "\n", " ").alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    parsed = parsed.withColumns({"layout": layout, "turns": F.transform(turns, clean)})
    pieces = F.transform("turns", lambda t: F.struct(F.concat(F.lit("<s>"), escape(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"), (t["role"] == "assistant").alias("learn")))
    parsed = parsed.withColumn("_pieces", pieces)

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["head"])
        end = start + F.length(piece["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 4).alias("at"), F.when(piece["learn"], F.concat(state["loss"], span)).otherwise(state["loss"]).alias("loss"))

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("loss"))
    written = F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"], F.lit("</s>"))), "")
    return parsed.withColumns({"formatted": written, "loss": F.aggregate("_pieces", start, add, lambda s: s["loss"])}).drop("_record", "_pieces")
