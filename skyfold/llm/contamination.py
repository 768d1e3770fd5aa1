"""Benchmark passages in training documents, found with suffix arrays.

Each task indexes a shard of documents: it sorts the word suffixes and looks up every
suffix of the benchmark by binary search, which gives all places where it occurs and how
far it matches. Words that no benchmark item has end every match, so only suffixes with
enough benchmark words in a row are sorted, and the array stays small. Nothing is shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.functions.joins import materialize
from skyfold.llm.memory import frees_memory
from skyfold.llm.text import word_hashes, word_spans

#: After lower-casing: digits, a-z and everything beyond ASCII.
IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Bytes of text that one suffix array covers, and of benchmark text that a task holds at once.
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20
#: Bytes of a symbol, and benchmark windows looked up at once.
SYMBOL = 4
LOOKUPS = 1 << 16


def item_words(text: str) -> np.ndarray:
    data = b" " + text.encode().lower() + b" "
    return word_hashes(data, *word_spans(np.frombuffer(data, np.uint8), IN_WORD))


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The positions of ``symbols`` in the order of what follows them.

    Each pass sorts by twice as many symbols as the one before, so memory doesn't depend on
    how long the suffixes are.
    """
    rank, reach = symbols.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-reach] = rank[reach:] + 1
        keys = (rank << 32) + after
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        steps = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
        rank[order] = steps
        reach *= 2
        if steps[-1] == len(steps) - 1 or reach >= len(steps):
            return order


def window_keys(symbols: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` symbols from each of ``starts``, a row each."""
    return np.lib.stride_tricks.sliding_window_view(symbols, width)[starts]


def as_strings(keys: np.ndarray) -> np.ndarray:
    """Rows of big-endian symbols as byte strings, which sort in the same order."""
    return np.ascontiguousarray(keys).view(f"S{keys.shape[1] * SYMBOL}").ravel()


class BenchmarkIndex:
    """The benchmark's suffix array and its distinct windows, over one array of symbols.

    Every distinct word has a symbol from 1 on. Items are kept apart by ``width`` zeros, which
    also fill up the windows of shorter items. Items of the same words are stored once.
    """

    def __init__(self, items: list[tuple[str, str]], width: int):
        ids = defaultdict(list)
        for item_id, text in items:
            if len(found := item_words(text)):
                ids[found.tobytes()].append(item_id)
        self.width = width
        self.item_ids = list(ids.values())
        texts = [np.frombuffer(words, np.uint64) for words in ids]
        sizes = np.array([len(t) for t in texts], np.int64)
        self.shortest = min(width, int(sizes.min(initial=width)))
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *texts]))
        gap = np.zeros(width, np.uint64)
        joined = np.concatenate([gap, *(part for t in texts for part in (np.searchsorted(self.vocabulary, t) + 1, gap))])
        self.symbols = joined.astype(">u4")
        self.packed = self.symbols.tobytes()
        order = suffix_order(self.symbols)
        self.suffixes = order[self.symbols[order] > 0].astype(np.int32)

        # Equal windows are neighbours in the suffix array.
        counts = np.maximum(sizes - width, 0) + 1
        owner = np.full(len(joined), -1, np.int32)
        first = width + np.cumsum(sizes + width) - sizes - width
        for item, (start, count) in enumerate(zip(first.tolist(), counts.tolist())):
            owner[start : start + count] = item
        starts = self.suffixes[owner[self.suffixes] >= 0]
        self.owners = owner[starts]
        keys = as_strings(window_keys(self.symbols, starts, width))
        fresh = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
        self.windows = starts[fresh]
        self.bounds = np.append(fresh, len(starts))

    def symbols_of(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's symbol; 0 if the benchmark doesn't have it."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), ">u4")
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(">u4")

    def find_windows(self, array: np.ndarray):
        """``(window, low, high)`` of the windows that begin the sorted strings ``array[low:high]``."""
        for i in range(0, len(self.windows), LOOKUPS) if len(array) else ():
            keys = window_keys(self.symbols, self.windows[i : i + LOOKUPS], self.width)
            above = as_strings(np.where(keys == 0, 0xFFFFFFFF, keys).astype(">u4"))  # a short item may go on in any way
            low = np.searchsorted(array, as_strings(keys))
            near = np.flatnonzero(array[np.minimum(low, len(array) - 1)] <= above)
            high = np.searchsorted(array, above[near], "right")
            some = low[near] < high
            yield near[some] + i, low[near][some], high[some]

    def items_with(self, window: int) -> set:
        """The ids of all items that hold a window."""
        owners = self.owners[self.bounds[window] : self.bounds[window + 1]].tolist()
        return {item_id for item in set(owners) for item_id in self.item_ids[item]}

    def match_length(self, words: bytes) -> int:
        """How many of ``words``, from the first on, stand in a row in the benchmark."""
        size = len(words)
        following = lambda i: self.packed[i * SYMBOL : i * SYMBOL + size]
        place = bisect_left(self.suffixes, words, key=following)
        return max(shared_words(words, following(i)) for i in self.suffixes[max(place - 1, 0) : place + 1].tolist())

    def longest_match(self, words: bytes) -> int:
        """The most of ``words``, all known to the benchmark, that stand there in a row."""
        size, best, start = len(words) // SYMBOL, 0, 0
        while size - start > best:
            end = start + self.match_length(words[start * SYMBOL :])
            best = max(best, end - start)
            # The next match that isn't part of this one holds the word at ``end``; find where it starts.
            before, start = start, end
            while start - before > 1:
                middle = (before + start) // 2
                if self.match_length(words[middle * SYMBOL : (end + 1) * SYMBOL]) == end + 1 - middle:
                    start = middle
                else:
                    before = middle
        return best


def shared_words(a: bytes, b: bytes) -> int:
    """How many symbols ``a`` and ``b`` have in common from the first on."""
    size = min(len(a), len(b)) // SYMBOL
    differ = np.frombuffer(a, "<u4", size) != np.frombuffer(b, "<u4", size)
    return int(differ.argmax()) if differ.any() else size


def search_shard(texts: list[bytes], index: BenchmarkIndex) -> list[tuple[int, list[dict], list[str], int]]:
    """For each text: its words, the spans of words inside benchmark windows, the items, the longest match."""
    data = b"\n" + b"\n".join(texts).lower() + b"\n"
    starts, ends = word_spans(np.frombuffer(data, np.uint8), IN_WORD)
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    first = np.searchsorted(starts, begins)  # each text's first word
    symbols = index.symbols_of(word_hashes(data, starts, ends))
    n, width = len(symbols), index.width

    stops = symbols == 0  # a match can't hold this word
    breaks = np.union1d(np.flatnonzero(stops), first)  # nor go on at this one
    at_break = np.zeros(n + 1, np.int64)
    at_break[breaks] = 1
    so_far = np.cumsum(at_break)
    m = index.shortest
    places = np.flatnonzero(~stops[: max(n - m + 1, 0)] & (so_far[m - 1 : n] == so_far[: max(n - m + 1, 0)]))

    # The suffix array: no window is longer than ``width``, so that many words decide the order.
    keys = window_keys(np.pad(symbols, (0, width)), places, width)
    keys[np.arange(width) >= (breaks[np.searchsorted(breaks, places, "right")] - places)[:, None]] = 0
    array = as_strings(keys)
    order = np.argsort(array)
    array, places = array[order], places[order]

    steps = np.zeros(n + 1, np.int64)
    items: dict[int, set] = defaultdict(set)
    for windows, low, high in index.find_windows(array):
        sizes = (window_keys(index.symbols, index.windows[windows], width) > 0).sum(axis=1)
        for window, size, a, b in zip(windows.tolist(), sizes.tolist(), low.tolist(), high.tolist()):
            found = places[a:b]
            steps[found] += 1
            steps[found + size] -= 1
            item_ids = index.items_with(window)
            for doc in set((np.searchsorted(first, found, "right") - 1).tolist()):
                items[doc] |= item_ids

    inside = np.cumsum(steps[:n]) > 0
    out = []
    for doc, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        spans, longest = [], 0
        if doc in items:
            flags = np.concatenate([[False], inside[a:b], [False]])
            edges = np.flatnonzero(flags[1:] != flags[:-1]).tolist()
            spans = [{"start": x, "end": y} for x, y in zip(edges[::2], edges[1::2])]
            longest = max(index.longest_match(symbols[a + s["start"] : a + s["end"]].tobytes()) for s in spans)
        out.append((b - a, spans, sorted(x for x in items.get(doc, ()) if x is not None), longest))
    return out


FOUND = "n_words long, spans array<struct<start:int,end:int>>, items array<string>, longest_match long"
FOUND_TYPES = {
    "n_words": pa.int64(),
    "spans": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
    "items": pa.list_(pa.string()),
    "longest_match": pa.int64(),
}


def merged(one: tuple, other: tuple) -> tuple:
    """What two blocks of the benchmark found in the same text, as if they were one."""
    spans = []
    for span in sorted(one[1] + other[1], key=lambda s: s["start"]):
        if spans and span["start"] <= spans[-1]["end"]:
            spans[-1] = {"start": spans[-1]["start"], "end": max(spans[-1]["end"], span["end"])}
        else:
            spans.append(span)
    return one[0], spans, sorted({*one[2], *other[2]}), max(one[3], other[3])


def benchmark_blocks(benchmark: DataFrame):
    """The benchmark's ``(item_id, text)`` in blocks of about ``BLOCK_BYTES``, one in memory at a time."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = size // BLOCK_BYTES + 1
    for i in range(count):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i).collect()]


def search_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Find benchmark passages in every document: columns ``row`` (the document) and those of ``FOUND``.

    A window is ``width`` words of an item in a row, or all words of a shorter item. ``spans``
    are the document's words inside windows, ``items`` the ids whose windows occur, and
    ``longest_match`` the most words in a row that a document and an item share, if a window
    occurs. A null text has no words, an item with a null id is searched but not listed, and
    repeated rows are judged alike. Documents are never shuffled. A benchmark too large for
    one task is searched block by block, with the findings so far stored in between.
    """
    found = docs.select(F.struct("*").alias("row"))
    schema = f"row {found.schema['row'].dataType.simpleString()}, {FOUND}"
    place = docs.columns.index("text")
    for k, items in enumerate(benchmark_blocks(benchmark)):
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(items, width))

        @frees_memory
        def run(batches, index=index, later=k > 0):
            for batch in batches:
                texts = batch.column(0).field(place).cast(pa.binary()).fill_null(b"")
                sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
                full = np.searchsorted(sizes, np.arange(SHARD_BYTES, sizes[-1] if len(sizes) else 0, SHARD_BYTES))
                cuts = np.unique([0, *full, batch.num_rows]).tolist()
                for a, b in zip(cuts, cuts[1:]):
                    rows = search_shard(texts[a:b].to_pylist(), index.value)
                    if later:
                        before = zip(*(batch.column(i)[a:b].to_pylist() for i in range(1, 5)))
                        rows = [merged(x, y) for x, y in zip(before, rows)]
                    columns = [pa.array(v, t) for v, t in zip(zip(*rows), FOUND_TYPES.values())]
                    yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], *columns], ["row", *FOUND_TYPES])

        found = (materialize(found) if k else found).mapInArrow(run, schema)
    return found


def words_hit():
    """How many of the document's words lie in ``spans``."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated():
    """At least a twentieth of the words, and one at least, lie in benchmark windows."""
    return (words_hit() > 0) & (20 * words_hit() >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """The rows of ``docs`` that aren't contaminated, with all their columns."""
    return search_benchmark(docs, benchmark, width).where(~is_contaminated()).select("row.*")
