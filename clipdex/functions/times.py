"""Column expressions for ``timestamp_ntz`` values.

``unix_micros`` and ``date_trunc`` convert through the session time zone, which shifts hours around
daylight saving transitions. These expressions avoid time zone conversion entirely.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, pmod

MICROS_PER_SECOND = 1_000_000


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00:00."""
    seconds = (timestamp - lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(20,6)"
    )
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def time_bucket_start(micros: Column, length: int) -> Column:
    """Round epoch microseconds down to the start of a bucket of ``length`` microseconds."""
    return micros - pmod(micros, lit(length))


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))
