"""SentencePiece BPE: documents to piece ids and back.

White space is written as a mark that begins words, and no piece reaches over the next
word's mark, so words are encoded on their own, and a task remembers their ids. All symbols of
all new words lie in one flat array. Each round finds every word's best pair, the leftmost if
several are equal, merges those pairs at once and closes the gaps, until no word has a pair.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.bpe import id_lists
from skyfold.llm.memory import frees_memory

#: Stands for a space and begins every word.
MARK = "▁"
#: Characters that are encoded together, and symbols from which a word is merged on its own.
BLOCK = 1 << 21
LONG = 256
#: Ids of distinct words that a task remembers before it starts anew.
REMEMBERED = 2_000_000


class PieceVocabulary:
    """A BPE model file with byte fallback. Only its bytes are shipped to the tasks."""

    def __init__(self, model_file: str):
        self.model = Path(model_file).read_bytes()
        if not self.processor().is_byte(self.processor().piece_to_id("<0x00>")):
            raise ValueError(f"{model_file} has no pieces for single bytes")

    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)


class PieceEncoder:
    """The pairs of pieces that merge, as sorted arrays.

    A symbol is the id of its piece. A character without a piece has the number of pieces
    plus its code point; it never merges and becomes the ids of its bytes.
    """

    def __init__(self, vocabulary: PieceVocabulary):
        model = self.model = vocabulary.processor()
        self.size = model.get_piece_size()
        special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
        ids = {model.id_to_piece(i): i for i in range(self.size) if not any(kind(i) for kind in special)}
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.end = model.eos_id()

        self.symbol_of = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        # The best score has rank 0; pieces of equal score share a rank.
        scores = np.array([model.get_score(i) for i in range(self.size)])
        rank = np.unique(-scores, return_inverse=True)[1].tolist()
        self.merges, neighbours = {}, set()
        for piece, i in ids.items():
            neighbours.update(zip(piece, piece[1:]))
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    self.merges[left * self.size + right] = (rank[i], i)
        self.pairs = np.array(sorted(self.merges), np.int64)
        self.ranks, self.merged = np.array([self.merges[pair] for pair in self.pairs.tolist()], np.int64).T
        self.none = self.size  # a rank behind all others: no merge
        #: Only characters that stand side by side in some piece can ever merge.
        self.neighbours = np.array(sorted(ord(a) << 21 | ord(b) for a, b in neighbours), np.int64)
        # A long run of marks fills its longest pieces from the left.
        longest = max((len(p) for p in ids if not p.strip(MARK)), default=1)
        self.word = re.compile(f"{MARK}{{{longest}}}(?={MARK})|{MARK}*[^{MARK}]+|{MARK}+")
        self.word_start = re.compile(f"(?<=[^{MARK}]){MARK}")
        self.forget()

    def forget(self):
        """Start with no known words. Each gets a number, and its ids lie from one begin to the next."""
        self.numbers: dict[str, int] = {}
        self.ids, self.begins = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def look_up(self, symbols: np.ndarray, part: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and the piece of the pairs that begin at some places."""
        after = np.minimum(at + 1, len(symbols) - 1)
        left, right = symbols[at], symbols[after]
        pair = left * self.size + right
        i = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = (self.pairs[i] == pair) & (np.maximum(left, right) < self.size) & (part[at] == part[after]) & (after > at)
        return np.where(known, self.ranks[i], self.none), self.merged[i]

    def merge_rounds(self, symbols: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of each part (numbered, in order) until none has a pair left."""
        done = []
        rank, piece = self.look_up(symbols, part, np.arange(len(symbols)))
        while len(symbols):
            first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            sizes = np.diff(np.append(first, len(part)))
            least = np.minimum.reduceat(rank, first)
            best = np.flatnonzero((rank == np.repeat(least, sizes)) & (rank < self.none))
            best = best[np.append(True, part[best[1:]] != part[best[:-1]])[: len(best)]]  # the leftmost of each part
            symbols[best] = piece[best]
            stays = np.repeat(least < self.none, sizes)
            done.append((symbols[~stays], part[~stays]))
            stays[best + 1] = False
            symbols, part, rank, piece = (x[stays] for x in (symbols, part, rank, piece))
            # Only the pairs on both sides of a merged one are new.
            new = (np.cumsum(stays) - 1)[best]
            new = np.concatenate([new, new[new > 0] - 1])
            rank[new], piece[new] = self.look_up(symbols, part, new)
        done.append((symbols, part))
        symbols, part = map(np.concatenate, zip(*done))
        order = np.argsort(part, kind="stable")
        return symbols[order], part[order]

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The same for one long part, whose rounds would each go through all of it."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def pairs(places):
            for i in places:
                if i >= 0 and after[i] < n and max(symbols[i], symbols[after[i]]) < self.size:
                    pair = symbols[i] * self.size + symbols[after[i]]
                    if pair in self.merges:
                        yield self.merges[pair][0], i, pair

        heap = list(pairs(range(n)))
        heapify(heap)
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            if symbols[i] < 0 or j >= n or symbols[i] * self.size + symbols[j] != pair:
                continue  # one of the two has merged since
            symbols[i], symbols[j], after[i] = self.merges[pair][1], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for found in pairs((before[i], i)):
                heappush(heap, found)
        return [s for s in symbols if s >= 0]

    def merge_long_words(self, symbols: np.ndarray, points: np.ndarray, word: np.ndarray):
        """Long words are cut where the two characters never stand side by side in a piece.

        Text without spaces falls into short parts this way.
        """
        if not len(points):
            return symbols, word
        sides = points[:-1] << 21 | points[1:]
        at = np.minimum(np.searchsorted(self.neighbours, sides), len(self.neighbours) - 1)
        begins = np.append(True, (self.neighbours[at] != sides) | (word[1:] != word[:-1]))
        part = np.cumsum(begins) - 1
        sizes = np.bincount(part)
        long = (sizes > LONG)[part]
        found = [self.merge_rounds(symbols[~long], part[~long])]
        for k in np.flatnonzero(sizes > LONG).tolist():
            merged = np.array(self.merge_long(symbols[part == k].tolist()), np.int64)
            found.append((merged, np.full(len(merged), k)))
        symbols, part = map(np.concatenate, zip(*found))
        order = np.argsort(part, kind="stable")
        return symbols[order], word[begins][part[order]]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's begin (and the last one's end)."""
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), lengths)
        symbols = self.symbol_of[points]
        long = np.repeat(lengths > LONG, lengths)
        short_ones = self.merge_rounds(symbols[~long], word[~long])
        long_ones = self.merge_long_words(symbols[long], points[long], word[long])
        symbols, word = map(np.concatenate, zip(short_ones, long_ones))
        order = np.argsort(word, kind="stable")
        symbols, word = symbols[order], word[order]

        odd = symbols >= self.size
        if odd.any():
            spelled = [[self.byte_ids[b] for b in chr(s - self.size).encode()] for s in symbols[odd].tolist()]
            sizes = np.ones(len(symbols), np.int64)
            sizes[odd] = list(map(len, spelled))
            symbols, word, odd = (np.repeat(x, sizes) for x in (symbols, word, odd))
            symbols[odd] = np.concatenate(spelled)
        return symbols, np.searchsorted(word, np.arange(len(words) + 1))

    def blocks(self, text: str):
        """The normalised text, cut before words into blocks of about ``BLOCK`` characters."""
        text, at = self.model.normalize(text), 0
        while at < len(text):
            cut = self.word_start.search(text, at + BLOCK)
            end = cut.start() if cut else len(text)
            yield text[at:end]
            at = end

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, closed by the end id."""
        found = [[] for _ in texts]
        waiting, size = [], 0
        for i, text in enumerate(texts):
            for block in self.blocks(text):
                waiting.append((i, block))
                size += len(block)
                if size >= BLOCK:
                    self.encode_blocks(waiting, found)
                    waiting, size = [], 0
        self.encode_blocks(waiting, found)
        end = np.array([self.end], np.int32)
        return [np.concatenate([*parts, end]) for parts in found]

    def encode_blocks(self, blocks: list[tuple[int, str]], found: list[list[np.ndarray]]):
        """Add the ids of every ``(text number, block)`` to what was found for its text."""
        if len(self.ids) > REMEMBERED:
            self.forget()
        numbers, known = self.numbers, len(self.numbers)
        words = [[numbers.setdefault(w, len(numbers)) for w in self.word.findall(block)] for _, block in blocks]
        ids, begins = self.encode_words(list(islice(numbers, known, None)))
        self.begins = np.append(self.begins, begins[1:] + len(self.ids))
        self.ids = np.append(self.ids, ids.astype(np.int32))
        sizes = np.diff(self.begins)
        for (i, _), chosen in zip(blocks, words):
            n = sizes[chosen]
            shifts = self.begins[chosen] - np.cumsum(n) + n
            found[i].append(self.ids[np.repeat(shifts, n) + np.arange(n.sum())])


def encode_documents(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document, closed by the end id.

    A null text counts as empty and has the end id only. Repeated rows and null ids each
    keep their row. Names of special pieces are plain text.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    @frees_memory
    def run(batches):
        encoder = PieceEncoder(vocabulary)
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                ids = id_lists(encoder.encode(part.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "token_ids"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, f"doc_id {id_type}, token_ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded``, the text that the ids stand for.

    It equals the encoded text but for marks (U+2581), which come back as spaces.
    """
    id_type = encoded.schema["doc_id"].dataType.simpleString()

    @frees_memory
    def run(batches):
        decode = vocabulary.processor().decode
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = pa.array([decode(ids.values.to_pylist()) for ids in part.column(1)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {id_type}, token_ids array<int>, decoded string")
