"""Join helpers that keep small lookup tables from forcing a shuffle of big ones.

A broadcast is only planned after the small side has been measured: its rows
are counted up to a bound, and only when it fits is it broadcast. Beyond the
bound the plain join is used and Spark shuffles both sides (adaptive
execution may still pick a broadcast at run time). The small sides here are
aggregates over a few narrow columns, so counting them first costs one short
extra pass; they are not cached, because a cached plan over a folder that a
job keeps writing would be served stale.

Where the keys to look for are too many for that, a bitmap of them is broadcast
instead: it thins out the big table before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables keyed by site (or site and entity) stay far below this.
DEFAULT_BROADCAST_ROWS = 200_000

#: Bits for each key to look for: about one in so many other rows stays.
BITS_PER_KEY = 32
#: 32 MB; with more keys more of the other rows stay.
MOST_BITS = 2**28


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``small`` marked for broadcast when it has at most ``max_rows`` rows."""
    rows = small.limit(max_rows + 1).count()
    return F.broadcast(small) if rows <= max_rows else small


def fetched_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Like ``bounded_broadcast``, but a small side is computed only once.

    Its rows are fetched up to the bound and travel with the plan, so later
    changes to what it was read from cannot alter it. Not for time columns,
    which the way through Python could shift between time zones.
    """
    rows = small.limit(max_rows + 1).collect()
    return F.broadcast(small.sparkSession.createDataFrame(rows, small.schema)) if len(rows) <= max_rows else small


def possible_matches(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is in ``wanted``, and a few others that only a join tells apart.

    A broadcast bitmap of hashed keys tells them, of bounded size however many
    keys there are, so that ``rows`` themselves are not shuffled. ``key`` has the
    same type in both.
    """
    bits = min(BITS_PER_KEY * max(wanted.count(), 1), MOST_BITS)
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    at = F.bitmap_bit_position(place)
    bitmaps = wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(at).alias("bitmap"))
    byte = F.conv(F.hex(F.substring(bitmaps["bitmap"], F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (F.bitmap_bucket_number(place) == bitmaps["bucket"]) & (F.getbit(byte, (at % 8).cast("int")) == 1)
    return rows.join(F.broadcast(bitmaps), found, "left_semi")
