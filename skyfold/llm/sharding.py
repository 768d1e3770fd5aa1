"""Shuffled shards: a keyed permutation of row numbers decides each document's place.

Rows get global numbers 0 to n-1 in id order. A Feistel network permutes them: the number
is written as a pair (left, right) on an a-by-b grid that just holds n cells, and each round
adds a keyed hash of one half to the other. Numbers that land beyond n are permuted again
until they fall inside (cycle walking), so the result is a permutation of exactly n numbers.
Shard and slot follow from the permuted number by division: anyone who knows the row
number, n and the key can compute them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from skyfold.functions.joins import materialize

ROUNDS = 6
#: The grid has fewer than 2 * sqrt(n) + 2 cells to spare, so a walk leaves 0..n-1 for several
#: steps in a row only with a probability of about n ** (-steps / 2).
WALK_STEPS = 16


def number_rows(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``row_number`` (0 to n-1) in the order of ``order``, nulls last, without one large task.

    Rows are range-partitioned and stored; a row's number is its place in its partition plus
    the size of all partitions before it. Rows equal in ``order`` may be split over
    partitions, so no key is too frequent; which of them comes first isn't defined.
    """
    keys = [F.col(c).asc_nulls_last() for c in order]
    spread = rows.withColumn("_tie", F.monotonically_increasing_id())
    parted = materialize(
        spread.repartitionByRange(*keys, F.col("_tie"))
        .sortWithinPartitions(*keys, "_tie")
        .drop("_tie")
        .withColumn("_at", F.monotonically_increasing_id())
    )
    part = F.shiftright("_at", 33)
    sizes = parted.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row for each partition.
    return parted.join(F.broadcast(offsets), part == F.col("_part")).select(
        *rows.columns, (F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)).alias("row_number")
    )


def permuted(number: Column, n: int, key: int) -> Column:
    """The place of row ``number`` (0 to n-1) in a permutation of n rows that ``key`` selects."""
    width = max(1, math.isqrt(max(n - 1, 0)) + 1)
    height = max(1, -(-n // width))

    def turn(cell: Column, i: Column) -> Column:
        left, right = cell["l"], cell["r"]
        even = i % 2 == 0
        return F.struct(
            F.when(even, F.pmod(left + F.pmod(F.xxhash64(right, i, F.lit(key)), F.lit(width)), F.lit(width)))
            .otherwise(left).alias("l"),
            F.when(even, right)
            .otherwise(F.pmod(right + F.pmod(F.xxhash64(left, i, F.lit(key)), F.lit(height)), F.lit(height)))
            .alias("r"),
        )

    def once(x: Column) -> Column:
        cell = F.struct((x % width).cast("long").alias("l"), F.floor(x / width).cast("long").alias("r"))
        rounds = F.sequence(F.lit(1), F.lit(ROUNDS))
        return F.aggregate(rounds, cell, turn, lambda c: c["r"] * width + c["l"])

    steps = F.sequence(F.lit(1), F.lit(WALK_STEPS))
    place = F.aggregate(steps, once(number), lambda x, _: F.when(x < n, x).otherwise(once(x)))
    return F.when(place < n, place).otherwise(F.raise_error(F.lit("the walk didn't end; use another key")).cast("long"))


def assign_shards(docs: DataFrame, shards: int = 8, key: int = 20240229) -> DataFrame:
    """Each document's shard and its slot there: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    Shards differ by one row at most (``law`` is ``rows``), and slots count from 0 without a
    gap. ``size`` is the text's UTF-8 length plus 1; a null text counts as empty. Null ids
    are numbered last; repeated rows get places of their own. ``grown_shard`` is null: with
    another number of shards every row may move. The result depends on the rows and ``key`` only.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    numbered = number_rows(rows, ["doc_id", "text_crc32", "size"])
    n = numbered.count()
    placed = numbered.withColumn("_place", permuted(F.col("row_number"), n, key))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        (F.col("_place") % shards).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
