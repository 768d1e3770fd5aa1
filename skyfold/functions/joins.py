"""Joins against a key set whose size is checked before it is broadcast.

Key sets here (locations of a batch, batch dates) are small in practice but grow with
the data. The planner's size estimate is checked first. It comes from the size of compressed
files, so the rows can take several times as much; the limit for it leaves room for that. Otherwise the key set is stored once in the checkpoint folder,
counted, and broadcast only under a row limit; above it the join falls back to a shuffle
join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Largest key set broadcast to every executor: key rows here are under about 100 bytes,
# so this caps a broadcast near 100 MB.
BROADCAST_ROW_LIMIT = 1_000_000

# Planner estimate (bytes) under which a key set is broadcast without counting it.
ESTIMATE_BYTES_LIMIT = 8 * 1024 * 1024


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` in the checkpoint folder and cut its lineage (survives executor loss)."""
    from skyfold.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(
    big: DataFrame, keys: DataFrame, on, how: str = "inner", limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Join ``big`` with ``keys``, broadcasting ``keys`` only when it holds at most ``limit`` rows."""
    from pyspark.sql import functions as F

    if limit > 0 and estimated_bytes(keys) <= ESTIMATE_BYTES_LIMIT:
        return big.join(F.broadcast(keys), on, how)
    keys = materialize(keys)
    if keys.count() <= limit:
        keys = F.broadcast(keys)
    return big.join(keys, on, how)


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes (no job is run)."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())
