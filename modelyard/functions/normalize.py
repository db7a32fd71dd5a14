"""Column expressions that normalise and type raw CSV text.

All of them are Spark built-ins, so they stay inside whole-stage code generation.
Trimming removes ASCII spaces only (Spark's ``trim``), never tabs or other white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from modelyard.spec import CONTRACT_DOMAIN

# Optional minus sign and digits. "\z" is the end of the text; "$" would allow a line break before it.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Optional minus sign and digits with at most one decimal point.
DECIMAL_TEXT = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    return F.trim(_col(c))


def is_blank(c: str | Column) -> Column:
    """True for empty or all-space text, False for other text, NULL for NULL."""
    return strip_spaces(c) == F.lit("")


def parse_int(c: str | Column) -> Column:
    """Integer value of trimmed ``-?digits`` text that fits in int, else NULL."""
    t = strip_spaces(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_decimal(c: str | Column) -> Column:
    """Double value of trimmed decimal text, else NULL; ``NaN`` and ``Infinity`` give NULL."""
    t = strip_spaces(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_decimal_blank_zero(c: str | Column) -> Column:
    """Like :func:`parse_decimal`, but empty or all-space text is 0.0."""
    return F.when(is_blank(c), F.lit(0.0)).otherwise(parse_decimal(c))


def canonical_choice(c: str | Column, domain: dict[str, str] = CONTRACT_DOMAIN) -> Column:
    """Map trimmed, upper-cased text to its canonical spelling; anything else is NULL."""
    key = F.upper(strip_spaces(c))
    out = None
    for upper_form, canonical in domain.items():
        out = (F.when if out is None else out.when)(key == F.lit(upper_form), F.lit(canonical))
    return out


def first_upper_rest_lower(c: str | Column) -> Column:
    """Trimmed text with the first letter upper-case and the rest lower-case."""
    t = strip_spaces(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 2147483647)))


def binary_label(c: str | Column, positive: str = "Yes", negative: str = "No") -> Column:
    """1 for the positive word, 0 for the negative one, NULL otherwise."""
    c = _col(c)
    return F.when(c == F.lit(positive), F.lit(1)).when(c == F.lit(negative), F.lit(0))
