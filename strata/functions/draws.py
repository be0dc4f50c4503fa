"""Seeded, partition-independent random draws.

``rand(seed)`` depends on how rows are split into partitions, so the same seed
can give different rows on another cluster. Here a draw is a pure function of
(seed, purpose, key): the first 32 bits of ``md5("seed:purpose:key")`` divided
by 2^32, a uniform value in [0, 1). Any engine with MD5 reproduces it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """Uniform [0, 1) draw determined by seed, purpose and the key columns."""
    parts = [F.lit(f"{seed}:{purpose}")]
    for k in keys:
        c = F.col(k) if isinstance(k, str) else k
        parts.append(F.coalesce(c.cast("string"), F.lit("\u0000")))
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
