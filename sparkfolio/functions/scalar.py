"""Column-expression builders shared by the jobs. All of them stay inside Catalyst codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text with an optional sign and exponent, surrounding white space allowed.
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# One or more Unicode letters and nothing else.
LETTERS_ONLY = r"^\p{L}+$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_strict(c, fmt: str = "dd.MM.yyyy") -> Column:
    """Parse text as a date in ``fmt``; text in any other shape gives NULL instead of failing."""
    return F.try_to_date(col_(c), fmt)


def is_number(c) -> Column:
    """True when the text reads as a decimal number (NULL text gives False)."""
    return F.coalesce(col_(c).rlike(NUMERIC_TEXT), F.lit(False))


def as_number(c) -> Column:
    """The text as a double when it reads as a number, else NULL."""
    c = col_(c)
    return F.when(c.rlike(NUMERIC_TEXT), F.trim(c).cast("double"))


def is_letters(c) -> Column:
    """True when the text is made of letters only (accented letters included)."""
    return F.coalesce(col_(c).rlike(LETTERS_ONLY), F.lit(False))


def clip(c, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL."""
    c = col_(c)
    return F.when(c.isNull(), None).when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def ceil_to_slab(weight, slab) -> Column:
    """Round a whole-gram weight up to a whole number of slabs, at least one slab; NULL stays NULL."""
    w, s = col_(weight), col_(slab)
    return F.when(w.isNotNull(), F.greatest(F.ceil(w / s), F.lit(1)).cast("bigint") * s.cast("bigint"))


def cycle_position(c, n: int = 12) -> Column:
    """Zero-based position in a cycle of ``n`` periods (month of year from a month number)."""
    return F.pmod(col_(c), F.lit(n)).cast("int")


def format_percent(c, digits: int = 2) -> Column:
    """Render a percentage with a fixed number of decimals and a percent sign, e.g. '82.10%'."""
    return F.concat(F.format_string(f"%.{digits}f", col_(c)), F.lit("%"))


def format_fixed(c, digits: int = 2) -> Column:
    """Render a number with exactly ``digits`` decimals and no grouping marks."""
    return F.format_string(f"%.{digits}f", col_(c))


def digits_as_number(c) -> Column:
    """The digits of an identifier such as 'LP001002', read as a whole number."""
    return F.regexp_replace(col_(c), r"\D", "").cast("bigint")


def null_safe_differs(a, b) -> Column:
    """True when two values differ; a NULL on either side counts as different."""
    return F.coalesce(col_(a) != col_(b), F.lit(True))
