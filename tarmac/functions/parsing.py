"""Parsing and labelling expressions for raw flight records.

Everything here returns a ``Column`` and stays inside Spark's expression
engine, so it is evaluated in whole-stage generated code with no Python
round trip. ANSI mode is assumed to be on: every cast that can fail is a
``try_`` cast.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that the flight extracts use for "no value". A field equal to
# one of these (exactly, case and spaces included) is treated as missing.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "<NA>", "#N/A")

# A decimal number: optional sign, digits with at most one point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A calendar date written as yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when a text value is null or one of the missing-value tokens."""
    col = _col(c)
    return col.isNull() | col.isin(*tokens)


def null_if_missing(c: str | Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The text value, or NULL when it is a missing-value token."""
    col = _col(c)
    return F.when(~col.isin(*tokens), col)


def parse_decimal(c: str | Column) -> Column:
    """Parse decimal text to DOUBLE; anything that is not a plain decimal number is NULL.

    The pattern check comes first so that text Spark would otherwise accept
    (surrounding spaces, ``Infinity``) is treated as junk, compared exactly.
    """
    col = _col(c)
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


def to_measure(c: str | Column, dtype: str, fill: float = 0.0) -> Column:
    """Coerce a delay-like column to FLOAT: unparsable, NaN and missing become ``fill``.

    Text is parsed with :func:`parse_decimal`; numbers are widened to double,
    NaN is mapped to the fill value, and the result is narrowed to float.
    """
    col = _col(c)
    if dtype == "string":
        value = parse_decimal(col)
    else:
        value = col.cast("double")
    value = F.nanvl(value, F.lit(None).cast("double"))
    return F.coalesce(value, F.lit(float(fill))).cast("float")


def to_small_int(c: str | Column, fill: int = 0) -> Column:
    """Coerce a calendar or flag column to TINYINT, with missing as ``fill``."""
    col = _col(c)
    as_double = F.nanvl(col.try_cast("double"), F.lit(None).cast("double"))
    return F.coalesce(as_double.try_cast("tinyint"), F.lit(fill).cast("tinyint"))


def parse_iso_date(c: str | Column) -> Column:
    """Strict ``yyyy-MM-dd`` parse; other layouts and impossible days give NULL."""
    col = _col(c)
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def hhmm_hour(c: str | Column) -> Column:
    """Hour of an HHMM time as TINYINT (2400 gives 24; NULL stays NULL)."""
    col = _col(c)
    return F.floor(col.cast("double") / 100).cast("tinyint")


def late_label(c: str | Column, threshold: float = 15.0, inclusive: bool = False) -> Column:
    """0/1 TINYINT label: delay greater than (or, inclusive, at least) the threshold."""
    col = _col(c)
    cond = col >= F.lit(threshold) if inclusive else col > F.lit(threshold)
    return F.coalesce(cond, F.lit(False)).cast("tinyint")


def is_weekend(c: str | Column) -> Column:
    """1 for Saturday (6) and Sunday (7) on a Monday-1 day-of-week scale."""
    return F.coalesce(_col(c).isin(6, 7), F.lit(False)).cast("tinyint")


def route_key(origin: str | Column, dest: str | Column, sep: str = "_", null_token: str = "NA") -> Column:
    """Directed route key ``Origin_Dest``; a missing part is spelled ``null_token``."""
    return F.concat_ws(
        sep,
        F.coalesce(_col(origin), F.lit(null_token)),
        F.coalesce(_col(dest), F.lit(null_token)),
    )


def safe_ratio(num: str | Column, den: str | Column, zero: float | None = 0.0) -> Column:
    """num / den in double precision; ``zero`` (default 0) when the denominator is 0."""
    ratio = F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
    if zero is None:
        return ratio
    return F.coalesce(ratio, F.lit(float(zero)))


def apply_threshold(score: str | Column, threshold: float = 0.5) -> Column:
    """Predicted class as INT: 1 when the score is at least the threshold."""
    return F.coalesce(_col(score) >= F.lit(float(threshold)), F.lit(False)).cast("int")


def calendar_features(date_col: str | Column) -> dict[str, Column]:
    """Month (1-12) and DayOfWeek (Monday 1 .. Sunday 7) of a date, as TINYINT columns."""
    d = _col(date_col)
    return {"Month": F.month(d).cast("tinyint"), "DayOfWeek": (F.weekday(d) + 1).cast("tinyint")}
