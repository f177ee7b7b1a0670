"""Column expressions for raw listing text.

Stored listing cells are strings exactly as they came off a page or out of a
CSV file.  These helpers turn them into typed values with built-in Spark
expressions only, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that CSV readers of the stored files treat as missing.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A"]

# Unicode-aware white space (covers no-break space, tabs and newlines).
WS = r"(?U)\s"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` worked out a single time however often `use` names it.

    Spark shares repeated expressions by itself, but not inside functions on arrays.
    """
    return F.transform(F.array(value), use)[0]


def nullify(c) -> Column:
    """Null when the cell is one of the null-like tokens, else the cell."""
    c = col_of(c)
    return F.when(~c.isin(NULL_TOKENS), c)


def utrim(c) -> Column:
    """Trim Unicode white space from both ends."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def collapse_ws(c) -> Column:
    """Every run of Unicode white space becomes one space; ends trimmed."""
    return utrim(F.regexp_replace(col_of(c), r"(?U)\s+", " "))


def blank_to_null(c) -> Column:
    c = col_of(c)
    return F.when(F.length(c) > 0, c)


def first_digit_run(c, strip_chars: str = ",") -> Column:
    """First run of digits after deleting `strip_chars`, as bigint, else null."""
    c = col_of(c)
    cleaned = F.translate(c, strip_chars, "") if strip_chars else c
    digits = F.regexp_extract(cleaned, r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def count_or_zero(c, strip_chars: str = ",") -> Column:
    """Count-like text to a number: drop separators, first digit run, else 0."""
    return F.coalesce(first_digit_run(c, strip_chars), F.lit(0).cast("bigint"))


def number_truncated(c) -> Column:
    """Text read as a number and truncated towards zero ('2004.0' -> 2004)."""
    d = col_of(c).try_cast("double")
    return F.when(d.isNotNull() & (F.abs(d) < 2147483647.0), d.cast("int"))


def has_digit(c) -> Column:
    return col_of(c).rlike("[0-9]")
