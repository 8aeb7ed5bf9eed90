"""Bit positions of a per-key Bloom filter, computed as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Filter size and number of hash positions of the activity visitor filter.
ACTIVITY_FILTER_BITS = 72_984_448
ACTIVITY_FILTER_HASHES = 5


def bloom_positions(user: Column, hashes: int = ACTIVITY_FILTER_HASHES,
                    bits: int = ACTIVITY_FILTER_BITS) -> Column:
    """Array of the ``hashes`` bit positions of ``user``.

    Position ``i`` is the integer of the first 15 hex digits of
    ``md5(i || ':' || user)`` (UTF-8), modulo ``bits``.  Fifteen hex digits fit
    a signed 64-bit integer, so the arithmetic stays exact.
    """
    return F.transform(
        F.sequence(F.lit(0), F.lit(hashes - 1)),
        lambda i: F.pmod(
            F.conv(F.substring(F.md5(F.concat(i.cast("string"), F.lit(":"), user)), 1, 15), 16, 10)
            .cast("bigint"),
            F.lit(bits).cast("bigint")),
    )
