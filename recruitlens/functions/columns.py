"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def country_gb(c: ColumnOrName) -> Column:
    """Country codes with the United Kingdom spelt 'GB' whichever way it landed."""
    c = col(c)
    return F.when(c == F.lit("UK"), F.lit("GB")).otherwise(c)


def norm_channel(c: ColumnOrName) -> Column:
    """Marketing channel with the Facebook spellings folded into one."""
    c = col(c)
    return F.when((c == F.lit("FB")) | (F.lower(c) == F.lit("facebook")),
                  F.lit("Facebook")).otherwise(c)


def safe_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den as double; NULL when either side is NULL or den is 0."""
    den_d = col(den).cast("double")
    return F.when(den_d != 0, col(num).cast("double") / den_d)


def round_half_even(c: ColumnOrName, digits: int) -> Column:
    """Round a double half to even on its binary value, as NumPy does."""
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def ci_contains(c: ColumnOrName, needle: str) -> Column:
    """Case-insensitive substring test; NULL input gives NULL."""
    return F.lower(col(c)).contains(needle.lower())


def title_case(c: ColumnOrName) -> Column:
    """Title case where words also break at '/' and '-'.

    Spark's ``initcap`` breaks only at spaces, so 'african american/black'
    would keep a lower-case 'black'. An apostrophe stays within its word.
    """
    parts = F.split(F.lower(col(c)), r"(?<=[\s/-])")
    return F.array_join(
        F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "")
