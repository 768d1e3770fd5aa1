"""Passages of many words that stand in more than one document.

A suffix array of every word position would be several times the corpus. Here only suffixes
at minimiser positions are kept: of each stretch of text the position whose next words hash
lowest. Any two copies of a long passage keep the same positions. The suffixes are sorted
over the cluster and compared with their neighbours; where two begin alike, the match is
extended left and right in the documents themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.memory import frees_memory
from skyfold.llm.storage import stored
from skyfold.llm.text import utf8, window_hashes, window_minima, word_hashes, word_spans

NOT_SPACE = np.array([b not in b" \t\n\r\x0b\x0c" for b in range(256)])
#: Words by which suffixes are sorted and compared.
PREFIX = 8


def hashed_words(text: bytes) -> np.ndarray:
    data = b" " + text.lower() + b" "
    return word_hashes(data, *word_spans(np.frombuffer(data, np.uint8), NOT_SPACE))


def sparse_suffixes(docs: DataFrame, least_words: int) -> DataFrame:
    """For each document its number of words, and ``at`` and ``prefix`` of the suffixes kept.

    Every passage of ``least_words`` holds a kept suffix with its whole prefix.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    @frees_memory
    def pick(batches):
        for batch in batches:
            sizes, places, prefixes = [], [], []
            for text in batch.column(2):
                words = hashed_words(text.as_py())
                at = np.zeros(0, np.int64)
                if len(words) >= least_words:
                    hashes = window_hashes(words, PREFIX)
                    at = window_minima(hashes, least_words - PREFIX + 1)
                sizes.append(len(words))
                places.append(at.astype(np.int32))
                prefixes.append(hashes[at].view(np.int64) if len(at) else [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(sizes, pa.int64()),
                    pa.array(places, pa.list_(pa.int32())),
                    pa.array(prefixes, pa.list_(pa.int64())),
                ],
                ["doc_id", "text_hash", "n_words", "at", "prefix"],
            )

    schema = f"doc_id {id_type}, text_hash long, n_words long, at array<int>, prefix array<long>"
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), utf8("text")).mapInArrow(pick, schema)


def like_a_neighbour(batches):
    """Of suffixes in sorted order, those that begin as the one before or after.

    The first and last of a partition stay too: their neighbours are in other partitions.
    """
    last, last_kept = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        prefix = batch.column("prefix").to_numpy()
        same = prefix[1:] == prefix[:-1]
        joins = last is None or last.column("prefix")[0].as_py() == prefix[0]
        if last is not None and (last_kept or joins):
            yield last
        kept = np.concatenate([[joins], same]) | np.concatenate([same, [False]])
        last, last_kept = batch.slice(batch.num_rows - 1), bool(kept[-1])
        yield batch.slice(0, batch.num_rows - 1).filter(pa.array(kept[:-1]))
    if last is not None:
        yield last


def find_repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``doc_id, start_word, end_word, n_words, first_doc_id`` of each passage found in several documents.

    A passage is a stretch of the document in which every ``least_words`` words in a row, or
    the overlap of such stretches, occur in a document with another text; ``first_doc_id`` is the smallest
    id that has some of it. A copy of a whole text is one passage. Words are compared in
    lower case (A-Z), white space doesn't matter. Null and short texts have no passages. Rows that
    repeat an id and its text are one document. A null ``doc_id`` is kept, but is never ``first_doc_id``.
    """
    suffixes = stored(sparse_suffixes(docs, least_words), "suffixes")
    texts = suffixes.groupBy("text_hash").agg(
        F.min("doc_id").alias("least_id"), F.max("doc_id").alias("most_id"), F.max("n_words").alias("n_words")
    )
    copied = F.coalesce(F.col("least_id") < F.col("most_id"), F.lit(False))

    # Copies of a text have the same suffixes; one of them stands for all.
    own = suffixes.join(texts.select("text_hash", "least_id"), "text_hash").where(F.col("doc_id").eqNullSafe(F.col("least_id")))
    array = (
        own.select("text_hash", "doc_id", F.explode(F.arrays_zip("prefix", "at")).alias("s"))
        .select("s.prefix", "text_hash", "doc_id", "s.at")
        .repartitionByRange("prefix", "text_hash", "at")
        .sortWithinPartitions("prefix")
    )
    alike = array.mapInArrow(like_a_neighbour, array.schema)
    places = alike.groupBy("text_hash", "doc_id").agg(F.collect_set("at").alias("at"))

    windows = stored(windows_around(docs, places, least_words), "windows")
    # Stored, so that the join has a shuffle of its own, in which Spark can split a very common window.
    repeated = stored(
        windows.groupBy("window")
        .agg(F.min("doc_id").alias("first_doc_id"), F.min("text_hash").alias("a"), F.max("text_hash").alias("b"))
        .where("a <> b")
        .select("window", "first_doc_id"),
        "repeated-windows",
    )
    found = windows.join(repeated, "window").select("text_hash", "start", "last", "first_doc_id")
    order = Window.partitionBy("text_hash").orderBy("start")
    fresh = F.coalesce(F.col("start") > F.lag("last").over(order) + least_words, F.lit(True))
    passages = (
        found.withColumn("passage", F.sum(fresh.cast("int")).over(order))
        .groupBy("text_hash", "passage")
        .agg(F.min("start").alias("start"), F.max("last").alias("last"), F.min("first_doc_id").alias("first_doc_id"))
    )
    partly = passages.join(texts.where(~copied), "text_hash").select(
        F.col("least_id").alias("doc_id"),
        F.col("start").cast("long").alias("start_word"),
        (F.col("last") + least_words).cast("long").alias("end_word"),
        "first_doc_id",
    )
    whole = texts.where(copied & (F.col("n_words") >= least_words)).select("text_hash", "least_id")
    entire = suffixes.select("text_hash", "doc_id", "n_words").distinct().join(whole, "text_hash").select(
        "doc_id", F.lit(0).cast("long").alias("start_word"), F.col("n_words").alias("end_word"), F.col("least_id").alias("first_doc_id")
    )
    return partly.union(entire).select(
        "doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "first_doc_id"
    )


def windows_around(docs: DataFrame, places: DataFrame, size: int) -> DataFrame:
    """The hash and start of every window of ``size`` words that holds a suffix's prefix in ``places``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), utf8("text").alias("text"))
    same = texts["id"].eqNullSafe(places["doc_id"]) & (texts["hash"] == places["text_hash"])

    @frees_memory
    def extend(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                words = hashed_words(batch.column(2)[row].as_py())
                at = batch.column(3)[row].values.to_numpy()
                near = np.zeros(len(words) - size + 2, np.int64)
                np.add.at(near, np.maximum(at + PREFIX - size, 0), 1)
                np.add.at(near, np.minimum(at + 1, len(near) - 1), -1)
                starts = np.flatnonzero(np.cumsum(near[:-1]) > 0)
                hashes = window_hashes(words, size)[starts].view(np.int64)
                # One word over and over gives equal windows in a row; they are one row here.
                new = np.flatnonzero((np.diff(hashes, prepend=0) != 0) | (np.diff(starts, prepend=-2) != 1))
                last = starts[np.append(new[1:], len(starts)) - 1]
                here = pa.array(np.full(len(new), row, np.int32))
                columns = [pa.array(hashes[new]), batch.column(0).take(here), batch.column(1).take(here)]
                columns += [pa.array(x.astype(np.int32)) for x in (starts[new], last)]
                yield pa.RecordBatch.from_arrays(columns, ["window", "doc_id", "text_hash", "start", "last"])

    return texts.join(places, same).select("doc_id", "text_hash", "text", "at").mapInArrow(
        extend, f"window long, doc_id {id_type}, text_hash long, start int, last int"
    )
