"""Column expressions shared by every job.

All helpers return JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation and never call back into Python.

Rounding and number formatting follow Python's ``format`` rules: the exact
binary value of the double is rounded half-to-even.  Spark SQL's
``format_number(x, pattern)`` (Java ``DecimalFormat``) gives exactly those
digits, while ``round``/``bround``/``format_string`` do not, so every rounded
figure and every number shown in a rationale goes through it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that a spreadsheet export uses for "no value".
MISSING_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>"]

# A plain decimal after currency symbols and thousands separators are removed.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str, default: float | None = 0.0) -> Column:
    """``num / den`` when ``den > 0``, else ``default`` (no division by zero)."""
    n, d = col_(num), col_(den)
    out = F.when(d > 0, n.cast("double") / d.cast("double"))
    return out.otherwise(F.lit(default).cast("double")) if default is not None else out


def clamp(x: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(x, F.lit(float(lo))), F.lit(float(hi)))


def fmt(x: Column | str, digits: int) -> Column:
    """Text of ``x`` with ``digits`` decimals, as Python's ``f'{x:.Nf}'``."""
    pattern = "0" if digits == 0 else "0." + "0" * digits
    return F.call_function("format_number", col_(x), F.lit(pattern))


def fmt_grouped(x: Column | str, digits: int = 2) -> Column:
    """Text of ``x`` with thousands commas, as Python's ``f'{x:,.2f}'``."""
    pattern = "#,##0" if digits == 0 else "#,##0." + "0" * digits
    return F.call_function("format_number", col_(x), F.lit(pattern))


def fmt_percent(x: Column | str, digits: int = 0) -> Column:
    """Python's ``f'{x:.0%}'``: the double times 100, formatted, then '%'."""
    return F.concat(fmt(col_(x) * F.lit(100.0), digits), F.lit("%"))


def rnd(x: Column | str, digits: int) -> Column:
    """Round like Python's ``round(x, digits)`` on a double; ``-0.0`` becomes ``0.0``."""
    c = col_(x)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(
        fmt(c, digits).cast("double") + F.lit(0.0)
    )


def shortest(x: Column | str) -> Column:
    """Shortest round-trip text of a double, as Python's ``str(float)`` for
    values between 1e-4 and 1e16 (the range of scores and money here)."""
    return col_(x).cast("string")


def join_parts(sep: str, *parts: Column) -> Column:
    """Join the non-null parts with ``sep`` (conditional rationale pieces)."""
    return F.concat_ws(sep, *parts)


def when_text(cond: Column, text: Column | str) -> Column:
    t = F.lit(text) if isinstance(text, str) else text
    return F.when(cond, t)


def is_missing(c: Column | str) -> Column:
    """True when the cell is null, empty or a spreadsheet 'no value' token."""
    s = col_(c)
    # one list, long enough for Spark to look it up as a set
    return s.isNull() | s.isin("", *MISSING_TOKENS)


def text_or_empty(c: Column | str) -> Column:
    """Text cells: missing becomes '' and everything else is kept as read."""
    s = col_(c)
    return F.when(is_missing(s), F.lit("")).otherwise(s)


def _stripped(c: Column | str, chars: str) -> Column:
    # far faster than one regular expression for all of them
    return reduce(lambda text, char: F.replace(text, F.lit(char), F.lit("")), chars, col_(c))


def number(c: Column | str, chars: str = "$,") -> Column:
    """Measure cell to double once ``chars`` are removed; missing or junk is null."""
    cleaned = _stripped(c, chars)
    return F.when(cleaned.rlike(PLAIN_DECIMAL), cleaned.try_cast("double") + F.lit(0.0))


def money(c: Column | str, chars: str = "$,") -> Column:
    """Money cell to double: strip '$' and ','; missing or junk is 0."""
    return F.coalesce(number(c, chars), F.lit(0.0))


def count(c: Column | str) -> Column:
    """Count cell to bigint: strip '$' and ',', truncate toward zero; junk is 0."""
    return F.coalesce(money(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def words(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters (Unicode white space)."""
    return F.regexp_extract_all(col_(c), F.lit(r"(?U)\S+"), 0)


def word_tokens(c: Column | str) -> Column:
    """Maximal runs of Unicode word characters (letters, digits, '_')."""
    return F.regexp_extract_all(col_(c), F.lit(r"(?U)\w+"), 0)


def money_sum(c: Column | str) -> Column:
    """Order-independent sum of money: through decimal(38,6), back to double."""
    return F.sum(F.round(col_(c), 6).cast("decimal(38,6)")).cast("double")
