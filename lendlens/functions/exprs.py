"""Column expressions shared by every operator.

All helpers return Spark ``Column`` objects built from built-in functions, so
they stay inside whole-stage code generation and never call back into Python.
Null handling is explicit: Spark's ``least`` / ``greatest`` skip nulls, which
would silently turn a missing input into a bound, so every clip here keeps a
null input null.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_double(x: float) -> Column:
    return F.lit(float(x)).cast("double")


def safe_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den, null when den is zero or either side is null (never an error or inf)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def safe_div_or_zero(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den, 0 when den is zero or an operand is null."""
    return F.coalesce(safe_div(num, den), lit_double(0.0))


def clip(x: ColumnOrName, lo: float | Column | None = None, hi: float | Column | None = None) -> Column:
    """Clip x to [lo, hi]; a null x stays null."""
    c = col(x)
    out = c
    if lo is not None:
        out = F.greatest(out, lo if isinstance(lo, Column) else lit_double(lo))
    if hi is not None:
        out = F.least(out, hi if isinstance(hi, Column) else lit_double(hi))
    return F.when(c.isNotNull(), out)


def pos(x: ColumnOrName) -> Column:
    """max(x, 0); a null x stays null."""
    return clip(x, 0.0, None)


def pos_or_zero(x: ColumnOrName) -> Column:
    """max(x, 0), counting a null x as 0."""
    return F.coalesce(pos(x), lit_double(0.0))


def round_half_even(x: ColumnOrName, places: int = 0) -> Column:
    """Round half to even to ``places`` decimals, without negative zero.

    ``rint(x * 10^k) / 10^k`` is the same arithmetic NumPy's ``round`` uses, so
    results agree with pandas outputs bit for bit on decimal halves.
    """
    c = col(x).cast("double")
    if places == 0:
        return F.rint(c) + lit_double(0.0)
    scale = float(10**places)
    return F.rint(c * lit_double(scale)) / lit_double(scale) + lit_double(0.0)


def ladder(value: ColumnOrName, steps: Sequence[tuple[float, str]], otherwise: str | None,
           inclusive: bool = True) -> Column:
    """First label whose ceiling is >= value (or > when ``inclusive`` is False)."""
    v = col(value)
    expr = None
    for ceiling, label in steps:
        cond = v <= ceiling if inclusive else v < ceiling
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise) if expr is not None else F.lit(otherwise)


def floor_ladder(value: ColumnOrName, steps: Sequence[tuple[float, object]], otherwise: object) -> Column:
    """First label whose floor is <= value, steps given from the highest floor down."""
    v = col(value)
    expr = None
    for floor_, label in steps:
        cond = v >= floor_
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def map_lookup(key: ColumnOrName, mapping: Mapping[str, object], default: object = None) -> Column:
    """Dictionary lookup with a default, as a map literal (no join needed)."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    m = F.create_map(*pairs)
    found = F.try_element_at(m, col(key))
    return found if default is None else F.coalesce(found, F.lit(default))


def contains_any(text: ColumnOrName, needles: Iterable[str]) -> Column:
    """True when the lower-cased text contains any needle; null text matches nothing."""
    t = F.lower(col(text))
    expr = F.lit(False)
    for n in needles:
        expr = expr | F.coalesce(t.contains(n), F.lit(False))
    return expr


def truthy_text(x: ColumnOrName) -> Column:
    """Lenient flag parsing for free text.

    True when the trimmed, lower-cased text is 1, true, yes or y, or parses as a
    number that truncates to non-zero; false otherwise, null included.
    """
    t = F.lower(F.trim(col(x).cast("string")))
    as_num = t.try_cast("double")
    numeric_true = F.coalesce(
        F.when(F.isnan(as_num), F.lit(False)).otherwise(F.abs(as_num) >= 1.0), F.lit(False))
    return F.coalesce(t.isin("1", "true", "yes", "y"), F.lit(False)) | numeric_true


def truthy_number(x: ColumnOrName) -> Column:
    """A number counts as a true flag when it truncates to non-zero; null is false."""
    return F.coalesce(F.abs(col(x).cast("double")) >= 1.0, F.lit(False))


def number_or_zero(x: ColumnOrName) -> Column:
    return F.coalesce(col(x).cast("double"), lit_double(0.0))


def sigmoid(x: ColumnOrName) -> Column:
    return lit_double(1.0) / (lit_double(1.0) + F.exp(-col(x)))


def collapse_spaces(x: ColumnOrName) -> Column:
    """Every run of Unicode white space (tabs and non-breaking spaces too) becomes one space, trimmed."""
    return F.trim(F.regexp_replace(col(x), r"[\s\p{Z}\x{85}\x{1C}-\x{1F}]+", " "))
