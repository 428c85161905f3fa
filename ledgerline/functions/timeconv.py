"""Time conversions: ISO text and epoch seconds to UTC timestamps and back.

Empty or unreadable optional text is NULL rather than an error, so one bad record
never aborts a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def iso_to_timestamp(col: Column) -> Column:
    """ISO-8601 text such as ``2024-01-02T03:04:05Z`` as a timestamp; '' or junk is NULL."""
    return F.when(F.trim(col) != "", col.try_cast("timestamp"))


def epoch_to_timestamp(col: Column | str) -> Column:
    """Epoch seconds (number or decimal text) as a timestamp; NULL outside the years 1 to 9999."""
    seconds = (F.col(col) if isinstance(col, str) else col).try_cast("bigint")
    return F.timestamp_seconds(F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds))


def timestamp_to_epoch(col: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC."""
    return F.unix_seconds(col)


def whole_seconds(col: Column) -> Column:
    """A timestamp cut down to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(col))
