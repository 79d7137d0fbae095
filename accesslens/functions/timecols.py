"""Conversions between the log's zone-less wall-clock text and instants.

Spark's event-time watermarks need zoned timestamps. The log carries local
wall-clock text with no zone, so it is mapped to the instant with the same
reading in UTC, and window bounds are mapped back to zone-less timestamps.
Neither direction depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def wall_clock_instant(time: Column) -> Column:
    """The instant whose UTC reading is the given ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.try_to_timestamp(F.concat(time, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def instant_to_wall_clock(ts: Column) -> Column:
    """The zone-less timestamp with the UTC reading of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))
