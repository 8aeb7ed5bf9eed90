"""Time conversions between epoch milliseconds, timestamps and report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since the epoch of a timestamp."""
    return F.unix_millis(ts)


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    ms = epoch_ms(ts)
    return F.date_from_unix_date(((ms - F.pmod(ms, F.lit(86_400_000))) / 86_400_000).cast("int"))


def utc_text(ts: Column) -> Column:
    """Render a timestamp in UTC as ``yyyy-MM-dd HH:mm:ss.S``, whatever the
    session's time zone: no local time is involved, so hours that a zone skips
    or repeats do no harm."""
    ms, day_ms = epoch_ms(ts), 86_400_000
    day = F.date_from_unix_date(F.floor(ms / day_ms).cast("int")).cast("string")
    tenths = F.floor(F.pmod(ms, F.lit(day_ms)) / 100).cast("int")
    seconds = F.floor(tenths / 10).cast("int")
    return F.concat(day, F.format_string(" %02d:%02d:%02d.%d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60,
                                         seconds % 60, tenths % 10))


#: Largest magnitude of epoch milliseconds a Spark timestamp (microseconds in a
#: signed 64-bit integer) can hold.
MAX_TIMESTAMP_MS = (2 ** 63 - 1) // 1000


def millis_in_range(ms: Column) -> Column:
    """True when ``ms`` can be converted to a timestamp."""
    return ms.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS)
