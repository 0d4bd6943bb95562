"""Scalar column expressions.

All of them are built from Spark SQL functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export formats: day-first timestamps for spreadsheet users.
DAY_FIRST_PATTERN = "dd/MM/yyyy HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repo_key(owner, name) -> Column:
    """Entity key ``owner/name``, exact and case-sensitive.

    ``concat`` is null when either part is null, unlike ``concat_ws`` which
    would silently produce ``/name``.
    """
    return F.concat(_col(owner), F.lit("/"), _col(name))


def trim_ws(c) -> Column:
    """Remove leading and trailing space, tab, carriage return and line feed."""
    return F.regexp_replace(_col(c), r"^[ \t\r\n]+|[ \t\r\n]+$", "")


# The latest time a timestamp holds, as epoch milliseconds.
MAX_EPOCH_MILLIS = 9223372036854775


#: A date, or a date and a time of day with an optional zone; ``\z`` admits no line break behind it.
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z"


def parse_time(c) -> Column:
    """Parse a time stored as ISO-8601 text or as epoch digits, in UTC.

    Text made only of digits is epoch milliseconds when it has 13 or more
    digits and epoch seconds otherwise; times later than a timestamp can hold
    are null.  Anything else must be an ISO-8601 date with two-digit parts,
    alone or with a time of day, which may end in ``Z`` or an offset.  All other
    text gives null.
    """
    s = _col(c).cast("string")
    digits = s.rlike(r"^[0-9]+$")
    number = s.try_cast("bigint")
    return (
        F.when(digits & (F.length(s) < 13), F.timestamp_seconds(number))
        .when(digits & (number <= MAX_EPOCH_MILLIS), F.timestamp_millis(number))
        .when(s.rlike(ISO_TIME), F.try_to_timestamp(s))
    )


def month_name(c) -> Column:
    """Full English month name (``January``) of a date or timestamp."""
    return F.date_format(_col(c), "MMMM")


def join_names(arr, field: str = "name", sep: str = ", ") -> Column:
    """Join the ``field`` of each struct in an array, in order.

    Null when the array is null and the empty string when it is empty.
    """
    return F.array_join(F.transform(_col(arr), lambda x: x[field]), sep)


def day_first_text(c) -> Column:
    """Timestamp as ``dd/MM/yyyy HH:mm:ss`` text (session time zone, UTC)."""
    return F.date_format(_col(c), DAY_FIRST_PATTERN)


def european_number(c, decimals: int = 2) -> Column:
    """Number as text with '.' between thousands and ',' before decimals."""
    return F.translate(F.format_number(_col(c).cast("double"), decimals), ",.", ".,")


def parse_european_number(c) -> Column:
    """Inverse of :func:`european_number`."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"\.", ""), ",", ".").cast("double")


def erfc(c) -> Column:
    """Complementary error function, evaluated on the JVM.

    Spark SQL has no ``erfc``; the one in Apache Commons Math (on Spark's
    classpath) is exact far into the tail.  Null in, null out.
    """
    x = _col(c).cast("double")
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.call_function("reflect", F.lit("org.apache.commons.math3.special.Erf"),
                        F.lit("erfc"), x).cast("double"))
