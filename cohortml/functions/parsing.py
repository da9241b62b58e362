"""Forgiving and strict readers for the text fields of raw exports.

Raw stays and notes arrive as text, exactly as a headered CSV reader hands them
over. The study reads them with three rules:

* scores: trimmed text that is a decimal number (sign, fraction, exponent) is
  read as a double; anything else becomes the missing-score marker
  ``-999999.0``, the export's own convention;
* ages and times: the value must be readable, otherwise the job fails with an
  error that names the column;
* times: the leading numeric fields are read leniently, padded or not, with
  trailing text ignored and overflowing fields rolled forward (February 30 is
  March 2), the way a lenient date parser treats them.

Each reader is a single Catalyst expression, so it runs inside whole-stage code
generation and needs no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export's marker for a missing severity score.
MISSING_SCORE = -999999.0

# A decimal number: optional sign, digits with optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Leading fields of stay times, "yyyy-MM-dd HH:mm:ss", and of note chart
# times, "yyyy/MM/dd HH:mm".
STAY_TIME_PATTERN = r"^([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)"
CHART_TIME_PATTERN = r"^([0-9]+)/([0-9]+)/([0-9]+) ([0-9]+):([0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_empty(c: Column | str) -> Column:
    """The text value, with NULL read as the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def _fail(column_name: str, what: str) -> Column:
    return F.raise_error(F.lit(f"unreadable {what} in column {column_name}"))


def _trimmed(c: Column | str) -> Column:
    """Text without white space at either end, tabs and line breaks included."""
    return F.btrim(text_or_empty(c), F.lit(" \t\n\r\f\v"))


def decimal_or_marker(c: Column | str, marker: float | None = MISSING_SCORE) -> Column:
    """Trimmed decimal text as a double; anything else becomes ``marker``.

    With ``marker`` None a missing value is NULL, also where the text holds the
    export's own marker.
    """
    t = _trimmed(c)
    number = F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))
    return F.nullif(number, F.lit(MISSING_SCORE)) if marker is None else number.otherwise(F.lit(marker))


def strict_decimal(c: Column | str, column_name: str) -> Column:
    """Trimmed decimal text as a double; a value that is not a number fails the job."""
    t = _trimmed(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.cast("double")).otherwise(
        _fail(column_name, "number")
    )


def _lenient_time(c: Column, pattern: str, n_fields: int, column_name: str) -> Column:
    # One regex match finds the leading fields; splitting that prefix on its
    # separators yields all of them without matching again per field.
    prefix = F.regexp_extract(c, pattern, 0)
    parts = F.split(prefix, "[^0-9]+")
    fields = [parts.getItem(i).try_cast("int") for i in range(n_fields)]
    if n_fields == 5:
        fields.append(F.lit(0))
    year, month, day, hour, minute, second = fields
    origin = F.make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    # Adding the fields as one interval rolls overflow forward: months first,
    # then days, then the time of day.
    value = origin + F.make_interval(
        F.lit(0), month - 1, F.lit(0), day - 1, hour, minute, second
    )
    unreadable = prefix == F.lit("")
    for f in fields[:n_fields]:
        unreadable = unreadable | f.isNull()
    return F.when(unreadable, _fail(column_name, "time")).otherwise(value)


def lenient_stay_time(c: Column | str, column_name: str) -> Column:
    """A stay time read leniently as ``TIMESTAMP_NTZ``; unreadable text fails the job."""
    return _lenient_time(text_or_empty(c), STAY_TIME_PATTERN, 6, column_name)


def lenient_chart_time(c: Column | str, column_name: str) -> Column:
    """A note chart time read leniently, seconds 0; unreadable text fails the job."""
    return _lenient_time(text_or_empty(c), CHART_TIME_PATTERN, 5, column_name)


# Digits of a year and of any other time field that leave the time within range.
_YEAR_DIGITS, _FIELD_DIGITS = 4, 6


def is_decimal(c: Column | str) -> Column:
    """Whether ``strict_decimal`` can read the value."""
    return _trimmed(c).rlike(DECIMAL_PATTERN)


def _is_time(c: Column | str, pattern: str) -> Column:
    parts = F.split(F.regexp_extract(text_or_empty(c), pattern, 0), "[^0-9]+")
    sizes = F.transform(parts, lambda p, i: F.length(F.ltrim(p, F.lit("0"))) <= F.when(i == 0, _YEAR_DIGITS).otherwise(_FIELD_DIGITS))
    return (F.size(parts) > 1) & F.forall(sizes, lambda ok: ok)


def is_stay_time(c: Column | str) -> Column:
    """Whether ``lenient_stay_time`` can read the value."""
    return _is_time(c, STAY_TIME_PATTERN)


def is_chart_time(c: Column | str) -> Column:
    """Whether ``lenient_chart_time`` can read the value."""
    return _is_time(c, CHART_TIME_PATTERN)
