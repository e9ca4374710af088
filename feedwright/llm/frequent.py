"""Tables of the most frequent keys, small enough to send to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_count(counts: DataFrame, least: int, most: int) -> int:
    """The smallest limit, ``least`` or a power of two above it, that at most
    ``most`` rows of ``counts`` reach with their column ``n``."""
    size = F.length(F.conv(F.col("n").cast("string"), 10, 2))
    sizes = counts.where(F.col("n") >= least).groupBy(size.alias("bits")).agg(F.count(F.lit(1)).alias("rows")).collect()  # 64 rows at most
    if sum(r["rows"] for r in sizes) <= most:
        return least
    above, limit = 0, (1 << 63) - 1
    for row in sorted(sizes, key=lambda r: -r["bits"]):
        above += row["rows"]
        if above > most:
            break
        limit = 1 << (row["bits"] - 1)
    return max(limit, least)
