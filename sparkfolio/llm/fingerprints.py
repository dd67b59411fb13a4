"""Document fingerprints that tell which passages two versions differ in.

Texts are cut into passages of a few words, at places that the words themselves decide: an edit
changes the passages near it and no others, wherever it is. A fingerprint is an invertible Bloom
lookup table of the text's distinct passages: each one's digest is XORed into three cells of a small
section. Subtracting two tables leaves the passages that only one text has. Peeling takes them out
again, starting at cells with a single passage; when it gets stuck, larger tables are tried. Sections
have a few passages each, so the work grows with the text, not with its square, and neighbours fold into
one when tables of different sizes are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A passage ends where the next word's second letter is one of these, or with its line: after about ten words.
CUT = "\n| (?=[^ ][cltCLTàçä])"
#: Longer passages and words are cut between characters, at places that the characters before them decide.
LONGEST_PASSAGE = 400
PASSAGE_CHARACTERS = 48
#: A table has a section for so many passages at most, and a section has three rows of eight cells.
SECTION_PASSAGES = 4
ROWS, WIDTH = 3, 8
ROUNDS = 10
#: A second try has twice as many sections as the larger table for each of these bits.
LARGER_BITS = 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _shift(value: Column, bits: Column | int) -> Column:
    return F.call_function("shiftrightunsigned", value, bits if isinstance(bits, Column) else F.lit(bits))


def _cut_long(passage: Column) -> Column:
    """The parts of a passage without enough places to cut."""

    def mark(chars: Column) -> Column:
        near = lambda i: F.xxhash64(*(F.get(chars, i - back) for back in range(4)))
        return F.array_join(F.transform(chars, lambda c, i: F.when((i > 0) & (F.pmod(near(i), F.lit(PASSAGE_CHARACTERS)) == 0), F.concat(F.lit("\n"), c)).otherwise(c)), "")

    return F.split(_with(F.split(passage, ""), mark), "\n")


def _digest(passage: Column) -> Column:
    """48 bits of a passage's hash and 16 check bits of those, so that a single digest can be told from several in one cell."""
    return _with(_shift(F.xxhash64(passage), 16), lambda h: F.call_function("shiftleft", h, F.lit(16)).bitwiseOR(F.xxhash64(h).bitwiseAND(F.lit(0xFFFF))))


def _is_single(cell: Column) -> Column:
    return (cell != 0) & (F.xxhash64(_shift(cell, 16)).bitwiseAND(F.lit(0xFFFF)) == cell.bitwiseAND(F.lit(0xFFFF)))


def passage_digests(text: Column) -> Column:
    """Sorted digests of the distinct passages of a text; null counts as empty, and an empty text is one empty passage."""
    passages = F.split(F.coalesce(text, F.lit("")), CUT)
    long_ = F.exists(passages, lambda p: F.length(p) > LONGEST_PASSAGE)
    cut = F.flatten(F.transform(passages, lambda p: F.when(F.length(p) > LONGEST_PASSAGE, _cut_long(p)).otherwise(F.array(p))))
    return F.array_sort(F.array_distinct(F.transform(F.when(long_, cut).otherwise(passages), _digest)))


def _put(digests: Column, cells: Column | None = None) -> Column:
    """XOR each digest into its cell of every row; three bits of the digest tell which."""

    def fill(row: int, cell: int) -> Column:
        start = F.lit(0).cast("long") if cells is None else cells[row * WIDTH + cell]
        here = lambda d: d.bitwiseAND(F.lit((WIDTH - 1) << (16 + 3 * row))) == cell << (16 + 3 * row)
        return F.aggregate(digests, start, lambda v, d: F.when(here(d), v.bitwiseXOR(d)).otherwise(v))

    return F.array(*(fill(row, cell) for row in range(ROWS) for cell in range(WIDTH)))


def _groups(items: Column, key: Callable[[Column], Column], use: Callable[[Column, Column], Column]) -> Column:
    """``use(key, items)`` for each run of neighbours with an equal key."""

    def split(all_: Column, keys: Column) -> Column:
        firsts = F.filter(F.sequence(F.lit(0), F.size(keys) - 1), lambda i: (i == 0) | (F.get(keys, i) != F.get(keys, i - 1)))
        run = lambda at, k, starts: use(F.get(keys, at), F.slice(all_, at + 1, F.coalesce(F.get(starts, k + 1), F.size(keys)) - at))
        return _with(firsts, lambda starts: F.transform(starts, lambda at, k: run(at, k, starts)))

    return _with(items, lambda all_: _with(F.transform(all_, key), lambda keys: split(all_, keys)))


def _bits(digests: Column) -> Column:
    return F.greatest(F.lit(0), F.ceil(F.log2(F.size(digests) / SECTION_PASSAGES))).cast("int")


def table(digests: Column, bits: Column | None = None) -> Column:
    """``struct<n, bits, sections: array<struct<section, n, cells>>>`` of sorted digests.

    There are ``2 ** bits`` sections, told by the first bits of a digest; those without passages are left
    out. By default the number of passages decides how many there are.
    """

    def build(digests: Column) -> Column:
        section = lambda b: lambda d: _shift(_shift(d, 1), 63 - b)
        sections = lambda b: _groups(digests, section(b), lambda s, own: F.struct(s.alias("section"), F.size(own).alias("n"), _put(own).alias("cells")))
        return _with(_bits(digests) if bits is None else bits, lambda b: F.struct(F.size(digests).alias("n"), b.alias("bits"), sections(b).alias("sections")))

    return _with(digests, build)


def _peel(section: Column) -> Column:
    """Passages in a section of the difference: those taken out one by one, and an estimate for cells that are left.

    The estimate is the number of passages that fills so many cells on average, two at least and all that are left at most.
    """

    def step(state: Column, _: Column) -> Column:
        take = lambda found: F.when(F.size(found) == 0, F.struct(state["cells"].alias("cells"), state["n"].alias("n"), F.lit(True).alias("done"))).otherwise(
            F.struct(_put(found, state["cells"]).alias("cells"), (state["n"] + F.size(found)).alias("n"), F.lit(False).alias("done"))
        )
        return F.when(state["done"], state).otherwise(_with(F.array_distinct(F.filter(state["cells"], _is_single)), take))

    def finish(state: Column) -> Column:
        filled = F.size(F.filter(state["cells"], lambda c: c != 0))
        rest = section["n"] - state["n"]
        guess = F.greatest(F.lit(2.0), F.log(1 - filled / (ROWS * WIDTH)) / F.log(F.lit(1 - 1 / WIDTH)))
        return F.struct(state["n"].alias("n"), F.when(filled > 0, F.least(F.when(filled < ROWS * WIDTH, guess), rest.cast("double"))).otherwise(0.0).alias("left"))

    start = F.struct(section["cells"].alias("cells"), F.lit(0).alias("n"), F.lit(False).alias("done"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, finish)


def _subtract(ours: Column, theirs: Column) -> Column:
    """What is left of each section of the difference of two tables; the larger one folds to the size of the other."""

    def differ(pair: Column) -> Column:
        bits = F.least(pair["a"]["bits"], pair["b"]["bits"])
        fold = lambda t: F.transform(t["sections"], lambda s: F.struct(_shift(s["section"], t["bits"] - bits).alias("section"), s["n"].alias("n"), s["cells"].alias("cells")))
        add = lambda x, y: F.struct((x["n"] + y["n"]).alias("n"), F.zip_with(x["cells"], y["cells"], lambda c, d: c.bitwiseXOR(d)).alias("cells"))
        both = lambda own: F.aggregate(F.slice(own, 2, F.size(own)), F.struct(own[0]["n"].alias("n"), own[0]["cells"].alias("cells")), add)
        alone = lambda own: F.struct(own[0]["n"].alias("n"), F.lit(0.0).alias("left"))  # only one text has passages there
        subtract = lambda _, own: F.when(F.size(own) == 1, alone(own)).otherwise(_with(both(own), _peel))
        return _groups(F.array_sort(F.concat(fold(pair["a"]), fold(pair["b"]))), lambda s: s["section"], subtract)

    return _with(F.struct(ours.alias("a"), theirs.alias("b")), differ)


def likeness(ours: Column, theirs: Column, our_digests: Column, their_digests: Column) -> Column:
    """Shared passages over all passages of two texts, between 0 and 1, from the difference of their tables.

    Texts that differ too much for their tables get larger ones.
    """
    total = lambda peeled: F.aggregate(peeled, F.lit(0.0), lambda n, s: n + s["n"] + s["left"])
    fits = F.abs(ours["n"] - theirs["n"]) <= ROWS * WIDTH * F.call_function("shiftleft", F.lit(1), F.least(ours["bits"], theirs["bits"]))
    complete = F.when(fits, _with(_subtract(ours, theirs), lambda peeled: F.when(~F.exists(peeled, lambda s: s["left"] > 0), total(peeled))))
    more = F.greatest(_bits(our_digests), _bits(their_digests)) + LARGER_BITS
    passages = F.size(our_digests) + F.size(their_digests)
    differ = F.coalesce(complete, total(_subtract(table(our_digests, more), table(their_digests, more))))
    return _with(F.least(differ, passages), lambda d: (passages - d) / (passages + d))


def fingerprint(table: Column) -> Column:
    """A table as text: passages, bits, numbers of the sections, and all their cells; equal for equal texts."""
    listed = lambda values: F.array_join(values.cast("array<string>"), ",")
    sections = table["sections"]
    return F.concat_ws(";", table["n"], table["bits"], listed(sections["section"]), listed(F.flatten(sections["cells"])))


def compare_versions(pairs: DataFrame, texts: list[str]) -> DataFrame:
    """The rows of ``pairs`` with a ``fingerprint_<name>`` for each text column, and its likeness to the first one.

    The likenesses are ``near_<name>`` for every text column but the first. Null and empty texts have one
    empty passage; rows that repeat are compared each. Columns named like the new ones are replaced.
    """
    digests, tables = ({name: F.col(f"_{kind}_{name}") for name in texts} for kind in ("digests", "table"))
    rows = pairs.withColumns({f"_digests_{name}": passage_digests(F.col(name)) for name in texts})
    rows = rows.withColumns({f"_table_{name}": table(digests[name]) for name in texts})
    first = texts[0]
    rows = rows.withColumns({f"near_{name}": likeness(tables[first], tables[name], digests[first], digests[name]) for name in texts[1:]})
    rows = rows.withColumns({f"fingerprint_{name}": fingerprint(column) for name, column in tables.items()})
    return rows.drop(*(f"_{kind}_{name}" for name in texts for kind in ("digests", "table")))
