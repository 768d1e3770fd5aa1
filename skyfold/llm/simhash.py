"""Near-duplicates by SimHash fingerprints, found through several indexes at once.

A text's 64-bit fingerprint takes, for each bit, the majority over the hashes of its word
shingles, so similar texts differ in few bits. The fingerprint is cut into segments. If two
fingerprints differ in at most r bits, some segment differs in very few, so each fingerprint
is looked up in a table for each segment under all keys in that small Hamming ball, and only
what is found there is compared in full. Equal fingerprints count once, so copies cost nothing.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.joins import join_small, materialize
from skyfold.llm.components import connected_components
from skyfold.llm.memory import frees_memory
from skyfold.llm.text import byte_blocks, utf8, xxh64_of_spans

BITS = 64
#: For each byte, its 8 bits in 8 lanes of one byte each: up to 255 can be added at once.
LANES = np.array([sum((byte >> i & 1) << (8 * i) for i in range(8)) for byte in range(256)], np.uint64)
#: Bytes of text whose runs are hashed together.
BLOCK_BYTES = 1 << 20


def fingerprint(text: bytes, shingle: int) -> int:
    """The SimHash of one text, see :func:`text_fingerprints`."""
    return int(text_fingerprints([text], shingle)[0])


def text_fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    """The SimHash of each text: XXH64 (seed 42) of its runs of ``shingle`` lower-cased words.

    Words are separated by white space and A-Z are lowered. A text of fewer words is one
    run; one without words has fingerprint 0. A bit is set if more than half the hashes have it.
    All runs are hashed together, which takes a fraction of the time of one call for each.
    """
    prints = np.zeros(len(texts), np.uint64)
    words = [text.lower().split() for text in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return prints
    joined = b" ".join(b" ".join(words[i]) for i in filled.tolist())
    del words
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = np.append(0, ends[:-1] + 1)

    # A text's runs begin at its first words, one after the other.
    sizes = sizes[filled]
    counts = np.maximum(sizes - shingle, 0) + 1
    first_run = np.cumsum(counts) - counts
    first_word = np.cumsum(sizes) - sizes
    begin = np.arange(counts.sum()) + np.repeat(first_word - first_run, counts)
    hashes = xxh64_of_spans(joined, starts[begin], ends[begin + np.repeat(np.minimum(sizes, shingle) - 1, counts)], 42)

    # Bits are summed over up to 255 runs of a text at a time, then over the text.
    groups = (counts + 254) // 255
    first_group = np.cumsum(groups) - groups
    cuts = np.repeat(first_run - 255 * first_group, groups) + 255 * np.arange(groups.sum())
    sums = np.add.reduceat(LANES[hashes.astype("<u8").view(np.uint8).reshape(-1, 8)], cuts, axis=0)
    bits = np.add.reduceat(sums.view(np.uint8).reshape(len(sums), BITS), first_group, axis=0, dtype=np.int64)
    prints[filled] = np.packbits(2 * bits > counts[:, None], axis=1, bitorder="little").view("<u8").ravel()
    return prints


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every document."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    @frees_memory
    def run(batches):
        for batch in byte_blocks(batches, 1, BLOCK_BYTES):
            found = text_fingerprints(batch.column(1).to_pylist(), shingle)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(run, f"doc_id {id_type}, fingerprint long")


def segment_keys(segments: int, distance: int) -> list[tuple[int, int, list[int]]]:
    """For each segment: its lowest bit, its mask, and the changes to look up.

    With ``distance = q * segments + rest``, fingerprints within ``distance`` bits differ by
    at most q in one of the first ``rest + 1`` segments or by at most q - 1 in another.
    """
    q, rest = divmod(distance, segments)
    sizes = [BITS // segments + (i < BITS % segments) for i in range(segments)]
    keys = []
    for i, size in enumerate(sizes):
        radius = q if i <= rest else q - 1
        ball = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(size), n)]
        if ball:
            keys.append((sum(sizes[:i]), (1 << size) - 1, ball))
    return keys


def best_segments(count: int, distance: int) -> int:
    """The number of segments that takes the fewest lookups and comparisons for ``count`` fingerprints.

    Few fingerprints share a key of a long segment, but many keys are near it. Any number gives the
    same pairs.
    """

    def work(segments: int) -> float:
        return sum(len(ball) * (1 + count / (mask + 1)) for _, mask, ball in segment_keys(segments, distance))

    least = max(2, (distance + 1) // 2)  # with fewer, a fingerprint would have thousands of keys
    return min(range(least, max(least, 3) + 1), key=work)


def near_pairs(prints: DataFrame, distance: int, segments: int) -> DataFrame:
    """Pairs ``a < b`` of distinct ``fingerprint`` values that differ in at most ``distance`` bits."""
    tables = segment_keys(segments, distance)

    def keyed(name: str, changes: list[tuple[int, int, int, int]]) -> DataFrame:
        ways = F.array(*(F.struct(*(F.lit(v).cast("long").alias(n) for v, n in zip(c, ("segment", "low", "mask", "change")))) for c in changes))
        key = F.expr("(shiftrightunsigned(fingerprint, int(way.low)) & way.mask) ^ way.change")
        return prints.select("fingerprint", F.explode(ways).alias("way")).select(
            F.col("way.segment").alias("segment"), key.alias("key"), F.col("fingerprint").alias(name)
        )

    table = keyed("b", [(i, low, mask, 0) for i, (low, mask, _) in enumerate(tables)])
    probes = keyed("a", [(i, low, mask, change) for i, (low, mask, ball) in enumerate(tables) for change in ball])
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    same = (probes["segment"] == table["segment"]) & (probes["key"] == table["key"])
    return probes.join(table, same & near).select("a", "b")


def group_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents are linked if their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that links lead to. Null and wordless texts share
    fingerprint 0 and are linked as any others. Rows with a null id take part, but give no
    ``component_id``; a group of nothing else has a null one. Repeated rows stay repeated.
    """
    prints = materialize(fingerprints(docs, shingle))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    links = near_pairs(distinct, distance, best_segments(distinct.count(), distance))
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    ids = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    components = join_small(rooted, ids, "root").select("fingerprint", "component_id")
    return join_small(prints, components, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` without those that have a near-duplicate with a smaller id.

    Rows that repeat an id are one document here and stay or go together; rows without an id stay.
    """
    groups = group_near_duplicates(docs, shingle, distance)
    surplus = groups.where(F.col("doc_id") > F.col("component_id")).select("doc_id").distinct()
    return join_small(docs, surplus, "doc_id", "left_anti")
