"""Which keys of a new batch may be among those already stored, without reading these.

A Bloom filter keeps a few bits for each known key.  It is a table of bitmaps, so it grows
over the cluster as the keys do, and a batch adds bitmaps of its own keys.  A key whose bits are
not all set is new for certain; the others have to be looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 4
#: Bits per key of a new filter; it is full when half of its bits are set, at about 6 bits a key.
BITS_PER_KEY = 32
_BITMAP_BITS = 32_768


def _bits(keys: list[str], size: Column | int) -> Column:
    size = F.lit(size).cast("long")
    return F.array(*[F.pmod(F.xxhash64(F.lit(i), *keys), size) for i in range(HASHES)])


def key_filter(rows: DataFrame, keys: list[str], size: int | None = None) -> DataFrame:
    """Bitmaps (size, bucket, bitmap) of all keys in ``rows``; ``size`` is the total number of bits."""
    if size is None:
        size = max(1, -(-rows.count() * BITS_PER_KEY // _BITMAP_BITS)) * _BITMAP_BITS
    bits = rows.select(F.explode(_bits(keys, size)).alias("bit"))
    return bits.groupBy((F.floor(F.col("bit") / _BITMAP_BITS)).alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("bit") % _BITMAP_BITS).alias("bitmap")).select(F.lit(size).cast("long").alias("size"), "bucket", "bitmap")


def filter_size(known: DataFrame) -> int | None:
    """Total number of bits of a filter, or None if it is empty or full and has to be made anew."""
    size, used = known.agg(F.max("size"), F.sum(F.bitmap_count("bitmap"))).first()
    return size if size and 2 * used <= size else None


def maybe_known(rows: DataFrame, keys: list[str], known: DataFrame, size: int) -> DataFrame:
    """Distinct keys of ``rows`` that the filter may hold: all that it holds, and few others."""
    bits = rows.select(*keys).distinct().withColumn("bit", F.explode(_bits(keys, size))).withColumns({
        "bucket": F.floor(F.col("bit") / _BITMAP_BITS), "place": F.col("bit") % _BITMAP_BITS})
    byte = F.conv(F.hex(F.substring(F.col("bitmap"), (F.floor(F.col("place") / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(byte, int(place % 8)) & 1 = 1")
    return bits.join(known, "bucket").withColumn("byte", byte).where(is_set).groupBy(*keys).agg(
        F.countDistinct("bit").alias("found"), F.first(F.size(F.array_distinct(_bits(keys, size)))).alias("wanted")).where(
        "found = wanted").select(*keys)
