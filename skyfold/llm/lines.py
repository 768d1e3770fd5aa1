"""Removal of runs of lines that stood in an earlier document.

Lines are hashed, and of each window of lines the smallest hash is kept as a fingerprint
(winnowing). Two documents that share as many lines in a row as a window holds are sure to
share a fingerprint, so only places with a shared one are looked at closely: from there the
match is extended both ways, window by window, and all lines of the later run go.

Runs of fewer lines than a window count too if they hold many words or are a whole document.
Each of them is a fingerprint of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.joins import materialize
from skyfold.llm.memory import frees_memory, small_batches
from skyfold.llm.text import covered, utf8, window_hashes, window_minima

SPACES = b" \t\n\r\x0b\x0c"


def full_lines(text: bytes) -> tuple[list[bytes], list[int]]:
    """All lines, and the places of those that aren't blank."""
    lines = text.split(b"\n")
    return lines, [i for i, line in enumerate(lines) if line.strip(SPACES)]


def short_runs(hashes: np.ndarray, n_words: np.ndarray, run: int, least_words: int) -> list[tuple[int, int, np.uint64]]:
    """Start, number of lines and hash of the runs under ``run`` lines that count by themselves.

    Those are runs of ``least_words`` or more, but for runs that shorter ones cover, and a
    whole document, whose hash only another whole document has.
    """
    n = len(hashes)
    found = []
    ends = np.concatenate([[0], np.cumsum(n_words)])
    shorter = np.zeros(n + 1, bool)
    for width in range(1, min(run - 1, n) + 1):
        enough = ends[width:] - ends[:-width] >= least_words
        starts = np.flatnonzero(enough & ~(shorter[:-1] & shorter[1:]))
        if len(starts):
            found += [(at, width, value) for at, value in zip(starts.tolist(), window_hashes(hashes, width)[starts])]
        shorter = enough
    if 0 < n < run and ends[-1] < least_words:
        end_mark = np.uint64(0)
        found.append((0, n, window_hashes(np.append(hashes, end_mark), n + 1)[0]))
    return found


def fingerprints(docs: DataFrame, run: int, least_words: int) -> DataFrame:
    """``pick`` (a line's hash), its document, and the hashes of the ``run``-line windows around it.

    ``start`` is the first window's place among the lines that aren't blank, and ``width`` the
    number of lines in each. A shorter run that counts by itself is both pick and window.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    @frees_memory
    def pick(batches):
        for batch in batches:
            rows, picks, starts, widths, windows = [], [], [], [], []
            for row, text in enumerate(batch.column(2)):
                lines, full = full_lines(text.as_py())
                hashes = np.array([xxhash.xxh64_intdigest(lines[i].strip(SPACES)) for i in full], np.uint64)
                n_words = np.array([len(lines[i].split()) for i in full], np.int64)
                for start, width, value in short_runs(hashes, n_words, run, least_words):
                    rows.append(row)
                    picks.append(value)
                    starts.append(start)
                    widths.append(width)
                    windows.append([value.view(np.int64)])
                if len(full) < run:
                    continue
                near = window_hashes(hashes, run).view(np.int64)
                for at in window_minima(hashes, run).tolist():
                    rows.append(row)
                    picks.append(hashes[at])
                    starts.append(max(at - run + 1, 0))
                    widths.append(run)
                    windows.append(near[starts[-1] : at + 1])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.array(picks, np.uint64).view(np.int64)),
                    batch.column(0).take(pa.array(rows, pa.int32())),
                    batch.column(1).take(pa.array(rows, pa.int32())),
                    pa.array(starts, pa.int32()),
                    pa.array(widths, pa.int32()),
                    pa.array(windows, pa.list_(pa.int64())),
                ],
                ["pick", "doc_id", "text_hash", "start", "width", "windows"],
            )

    schema = f"pick long, doc_id {id_type}, text_hash long, start int, width int, windows array<long>"
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), utf8("text")).mapInArrow(pick, schema)


def later_runs(docs: DataFrame, run: int, least_words: int) -> DataFrame:
    """For each document with repeated runs (``doc_id``, ``text_hash``): ``start`` and ``width`` of their windows.

    What is repeated is stored before each join, because Spark splits a very common key over
    tasks only if no aggregation stands between the shuffle and the join.
    """
    picks = materialize(fingerprints(docs, run, least_words))
    shared = materialize(picks.groupBy("pick").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("pick"))
    start = (F.col("start") + F.col("i")).alias("start")
    place = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash", start, "width")
    around = picks.join(shared, "pick").select("*", F.posexplode("windows").alias("i", "window"))
    windows = materialize(around.select("window", place.alias("place")))
    first = windows.groupBy("window").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    repeated = materialize(first.where("first < last").select("window", "first"))
    later = windows.join(repeated, "window").where("place > first")
    return later.groupBy("place.doc_id", "place.text_hash").agg(F.collect_set(F.struct("place.start", "place.width")).alias("spans"))


def remove_repeated_lines(docs: DataFrame, run: int = 3, least_words: int = 50) -> DataFrame:
    """``docs`` without runs of lines that occur earlier; documents left empty go.

    A run counts if it has ``run`` lines or ``least_words`` words, on however few lines. A
    document that has neither goes if an earlier one consists of the same lines.
    Earlier means in a document with a smaller id, or further up in the same one. Lines are
    compared without white space at their ends, and blank lines don't count. Rows without an id
    come last. Rows that repeat both id and text are one document, not copies of each
    other. A null text stays null. All columns are kept.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    repeated = later_runs(docs, run, least_words)
    same = rows["id"].eqNullSafe(repeated["doc_id"]) & (rows["hash"] == repeated["text_hash"])
    matched = rows.join(repeated, same, "left").select("row", "spans")
    names = docs.columns
    place = names.index("text")

    @frees_memory
    def cut(batches):
        for batch in small_batches(batches):
            kept, texts = [], []
            for row, (text, spans) in enumerate(zip(batch.column(0).field(place), batch.column(1))):
                text = text.as_py()
                if spans.is_valid:
                    lines, full = full_lines(text.encode())
                    gone = covered(*(part.to_numpy() for part in spans.values.flatten()), len(full))
                    if gone.all():
                        continue
                    drop = {i for i, out in zip(full, gone.tolist()) if out}
                    text = b"\n".join(line for i, line in enumerate(lines) if i not in drop).decode()
                kept.append(row)
                texts.append(text)
            columns = batch.column(0).take(pa.array(kept, pa.int32())).flatten()
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return matched.mapInArrow(cut, docs.schema)
