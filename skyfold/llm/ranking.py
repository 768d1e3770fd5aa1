"""Ranked search: for each query, the documents that hold its rarest terms most often for their length.

A document's length enters its score only through a rounded number, the normaliser. The index
puts documents of equal normaliser into one stratum and sorts a term's postings by stratum, then by
how often the term occurs. So a weight is worked out once for each count in a stratum, and
the largest counts bound what any document there can score. A query visits the strata
with the highest bounds first and stops when no bound reaches its tenth-best score.

Each task indexes and searches the postings it reads, and only its best documents for each
query are shuffled. Only terms that some query uses are indexed.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.memory import frees_memory
from skyfold.llm.storage import stored
from skyfold.llm.text import utf8, word_hashes, word_spans

#: After lower-casing: digits, a-z and everything beyond ASCII.
IN_TERM = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Text that is cut into terms at once, postings in one index, and query text that a task holds.
TEXT_BYTES = 4 << 20
INDEX_POSTINGS = 2_000_000
QUERY_BYTES = 8 << 20


def query_blocks(queries: DataFrame, key: str):
    """The rows ``(key, text)`` with a text, in blocks of about ``QUERY_BYTES``, one in memory at a time."""
    rows = queries.select(key, "text").where("text is not null")
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = size // QUERY_BYTES + 1
    for i in range(count):
        yield [tuple(r) for r in rows.where(F.pmod(F.xxhash64(key, "text"), F.lit(count)) == i).collect()]


def terms_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all terms of all texts in a row, and where each text's begin (and the last one's end)."""
    data = b"\n" + b"\n".join(texts).lower() + b"\n"
    starts, ends = word_spans(np.frombuffer(data, np.uint8), IN_TERM)
    return word_hashes(data, starts, ends), np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in texts)]))


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id``, ``length`` in terms, and how often each ``term`` of the vocabulary occurs (``times``)."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    n = max(len(vocabulary), 1)

    @frees_memory
    def run(batches):
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy())
            full = np.searchsorted(sizes, np.arange(TEXT_BYTES, sizes[-1] if len(sizes) else 0, TEXT_BYTES))
            cuts = np.unique([0, *full, batch.num_rows]).tolist()
            for a, b in zip(cuts, cuts[1:]):
                hashes, begins = terms_of(batch.column(1)[a:b].to_pylist())
                length = np.diff(begins)
                at = np.minimum(np.searchsorted(vocabulary, hashes), n - 1)
                known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
                found, times = np.unique((np.repeat(np.arange(b - a), length) * n + at)[known], return_counts=True)
                offsets = pa.array(np.searchsorted(found, np.arange(b - a + 1) * n), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v.astype(np.int32))) for v in (found % n, times)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[a:b], pa.array(length), *lists], ["doc_id", "length", "terms", "times"]
                )

    texts = docs.select("doc_id", utf8("text").alias("text"))
    return texts.mapInArrow(run, f"doc_id {id_type}, length long, terms array<int>, times array<int>")


class StratifiedIndex:
    """Postings by term, then stratum, then count. A document is given by its place in ``normaliser``."""

    def __init__(self, normaliser: np.ndarray, docs: np.ndarray, terms: np.ndarray, times: np.ndarray, n_terms: int):
        self.normalisers, stratum = np.unique(normaliser, return_inverse=True)
        order = np.lexsort((times, stratum[docs], terms))
        self.docs, terms, times = docs[order], terms[order], times[order]
        stratum = stratum[self.docs]
        # A run holds the documents of one stratum where a term occurs equally often.
        new_group = np.append(True, (terms[1:] != terms[:-1]) | (stratum[1:] != stratum[:-1]))[: len(terms)]
        self.runs = np.flatnonzero(new_group | np.append(True, times[1:] != times[:-1])[: len(terms)])
        self.run_sizes = np.diff(np.append(self.runs, len(terms)))
        self.stratum, self.term = stratum[self.runs], terms[self.runs]
        count = times[self.runs].astype(np.int64)
        self.impact = 1_000_000_000 * count // (1000 * count + 8 * self.normalisers[self.stratum])
        # The last run of a term in a stratum has its largest count.
        self.tops = np.append(np.flatnonzero(new_group[self.runs])[1:], len(self.runs))[: new_group.sum()] - 1
        self.runs_of = np.searchsorted(self.term, np.arange(n_terms + 1))
        self.tops_of = np.searchsorted(self.term[self.tops], np.arange(n_terms + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int, most: int) -> list[tuple[int, int]]:
        """The ``most`` best ``(score, document)`` with a score of at least ``least``; earlier documents win ties."""
        tops, of = spread(self.tops_of[terms], self.tops_of[terms + 1])
        tops = self.tops[tops]
        bounds = np.zeros(len(self.normalisers), np.int64)
        np.add.at(bounds, self.stratum[tops], weights[of] * self.impact[tops])
        visits = np.argsort(-bounds, kind="stable")
        place = np.empty(len(visits), np.int64)
        place[visits] = np.arange(len(visits))

        runs, of = spread(self.runs_of[terms], self.runs_of[terms + 1])
        turn = place[self.stratum[runs]]
        order = np.argsort(turn, kind="stable")
        runs, gains, turn = runs[order], (weights[of] * self.impact[runs])[order], turn[order]

        best: list[tuple[int, int]] = []
        done, step = 0, 16
        while done < len(visits) and bounds[visits[done]] >= least:
            a, b = np.searchsorted(turn, (done, done + step))
            postings, of = spread(self.runs[runs[a:b]], self.runs[runs[a:b]] + self.run_sizes[runs[a:b]])
            docs, of_doc = np.unique(self.docs[postings], return_inverse=True)
            scores = np.zeros(len(docs), np.int64)
            np.add.at(scores, of_doc, gains[a:b][of])
            good = np.flatnonzero(scores >= least)
            good = good[np.argsort(-scores[good], kind="stable")[:most]]
            best = sorted([*best, *zip(scores[good].tolist(), docs[good].tolist())], key=lambda x: (-x[0], x[1]))[:most]
            if len(best) == most:
                least = max(least, best[-1][0])
            done, step = done + step, 2 * step
        return best


def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``start:end`` in a row, and which range each is from."""
    sizes = ends - starts
    of = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(of)) + (starts - np.cumsum(sizes) + sizes)[of], of


def search_postings(
    postings: DataFrame,
    queries: list[tuple[np.ndarray, np.ndarray]],
    n_terms: int,
    most: int,
    index_postings: int = INDEX_POSTINGS,
) -> DataFrame:
    """``query`` (its place in the list), ``doc_id`` and ``score``: each task's best documents for each query.

    ``postings`` has ``doc_id, normaliser, terms, times``; a query is its terms and their weights.
    """
    id_type = postings.schema["doc_id"].dataType.simpleString()
    shared = postings.sparkSession.sparkContext.broadcast(queries)

    def indexed(batches):
        """An index over the postings of some batches, and the ids of its documents."""
        table = pa.Table.from_batches(batches)
        table = table.take(pc.sort_indices(table, [("doc_id", "ascending")], null_placement="at_end"))  # for ties
        sizes = pc.list_value_length(table["terms"]).to_numpy()
        terms, times = (pc.list_flatten(table[name]).to_numpy() for name in ("terms", "times"))
        docs = np.repeat(np.arange(len(sizes)), sizes)
        return StratifiedIndex(table["normaliser"].to_numpy(), docs, terms, times, n_terms), table["doc_id"]

    def by_score(found):
        score, doc_id = found
        return -score, doc_id is None, 0 if doc_id is None else doc_id

    @frees_memory
    def run(batches):
        best: list[list] = [[] for _ in shared.value]

        def add(waiting):
            index, ids = indexed(waiting)
            for q, (terms, weights) in enumerate(shared.value):
                least = best[q][-1][0] if len(best[q]) == most else 1
                found = [(score, ids[doc].as_py()) for score, doc in index.search(terms, weights, least, most)]
                if found:
                    best[q] = sorted([*best[q], *found], key=by_score)[:most]

        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch.column(2).flatten())
            if size >= index_postings:
                add(waiting)
                waiting, size = [], 0
        if waiting:
            add(waiting)
        rows = [(q, doc_id, score) for q, found in enumerate(best) for score, doc_id in found]
        if rows:
            columns = zip(zip(*rows), (pa.int32(), batch.column(0).type, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["query", "doc_id", "score"])

    return postings.select("doc_id", "normaliser", "terms", "times").mapInArrow(
        run, f"query int, doc_id {id_type}, score long"
    )


def rank_documents(docs: DataFrame, queries: DataFrame, key: str = "item_id", most: int = 10) -> DataFrame:
    """``key``, ``rank``, ``doc_id`` and ``score``: the ``most`` best documents for each query.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z are lowered. Rare terms
    weigh more, repeats of a term add less and less, and long documents count for less. Equal
    scores go by ``doc_id``, null last. Only documents with a score above 0 are listed. A null
    or empty text has no terms, so it is never found and finds nothing. Repeated rows are
    ranked as documents and queries of their own.
    """
    schema = f"query int, `{key}` {queries.schema[key].dataType.simpleString()}"
    return reduce(DataFrame.unionByName, (rank_block(docs, block, key, schema, most) for block in query_blocks(queries, key)))


def rank_block(docs: DataFrame, block: list[tuple], key: str, schema: str, most: int) -> DataFrame:
    hashes, begins = terms_of([text.encode() for _, text in block])
    vocabulary = np.unique(hashes)
    counted = stored(count_terms(docs, vocabulary), "term-counts")
    n_docs, n_terms = counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the block's terms
        holding[row.term] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    asked = [np.searchsorted(vocabulary, np.unique(hashes[a:b])) for a, b in zip(begins, begins[1:])]

    # Decimals, since the product may not fit into 64 bits.
    normaliser = F.expr(f"10 + (90 * cast(length as decimal(20,0)) * {n_docs}BD) div {max(n_terms, 1)}BD")
    postings = counted.where(F.size("terms") > 0).withColumn("normaliser", normaliser.cast("long"))
    found = search_postings(postings, [(terms, weight[terms]) for terms in asked], len(vocabulary), most)
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= most)
    names = docs.sparkSession.createDataFrame([(q, name) for q, (name, _) in enumerate(block)], schema)
    return best.join(F.broadcast(names), "query").select(key, "rank", "doc_id", "score")
