"""Strict casts from bronze text to typed columns.

Bronze stores every value as text.  Silver reads it back with these
expressions, which stay inside Spark's generated code.  They fail the job on
text that is not a value of the target type, whatever the session's ANSI
setting, instead of silently turning it into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unreadable(c: Column, what: str) -> Column:
    """NULL for a NULL; any text raises."""
    return F.when(c.isNotNull(), F.raise_error(F.concat(F.lit(f"cannot read {what} from text: '"), c, F.lit("'"))))


def strict_cast(c: Column | str, dtype: DataType | str, what: str = "value") -> Column:
    """Cast text to ``dtype``; NULL stays NULL and unreadable text raises."""
    c = _col(c)
    # Each text is parsed once: only one without a value is looked at again.
    return F.coalesce(c.try_cast(dtype), _unreadable(c, what))


# Spark's own cast also reads surrounding spaces, type suffixes such as 1.0d, hexadecimal
# numbers, NaN and Infinity.  Each of them has a character that plain numbers lack.
NOT_IN_NUMBERS = "[^0-9.eE+-]"


def to_double(c: Column | str, what: str = "number") -> Column:
    """Digits with an optional sign, fraction and exponent to a double; text of any other form raises."""
    c = _col(c)
    return F.coalesce(F.when(~c.rlike(NOT_IN_NUMBERS), c.try_cast("double")), _unreadable(c, what))


def to_int_via_double(c: Column | str, what: str = "integer") -> Column:
    """Integer text that a float column may have written as ``81.0``.

    Reading through a double accepts both ``81`` and ``81.0``; text that is
    not a number still fails.
    """
    return to_double(c, what).cast(IntegerType())


def to_local_time(c: Column | str, what: str = "local time") -> Column:
    """Wall-clock text without offset to ``timestamp_ntz``.

    A zone-less timestamp keeps the site's local hour under any session time
    zone, so a local day never shifts.
    """
    return strict_cast(c, "timestamp_ntz", what)


def to_instant(c: Column | str, what: str = "instant") -> Column:
    """ISO-8601 text with a UTC offset to an instant (``timestamp``)."""
    return strict_cast(c, "timestamp", what)


def to_local_date(c: Column | str, what: str = "date") -> Column:
    return strict_cast(c, "date", what)


def measure_cast(c: Column | str, dtype: DataType, what: str) -> Column:
    """Bronze measure text to its silver type."""
    if isinstance(dtype, IntegerType):
        return to_int_via_double(c, what)
    return to_double(c, what) if isinstance(dtype, DoubleType) else strict_cast(c, dtype, what)
