"""Probabilities of words under a subword vocabulary, summed over all ways to split them.

A unigram model gives each piece a probability; a split has the product of its pieces'. The
pieces that fit into a word form a lattice, and a forward pass over it adds up all splits in
log space. The pieces are those of a fixed public vocabulary; their probabilities are
fitted to word counts by expectation maximisation. Words of equal length are worked on together,
long ones singly.
"""

from __future__ import annotations

from collections import defaultdict
from math import exp, log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.memory import frees_memory
from skyfold.llm.text import ODD

#: Begins every word, as in the vocabulary (where it is written U+2581).
MARK = b" "
#: Stands for the end of a text. No word holds this byte, so it has one split only.
END = b"\n"
#: Longer words go through the lattice one by one.
LONG = 64


def read_pieces(model_file: str) -> tuple[list[bytes], np.ndarray]:
    """The pieces of a vocabulary that can occur in a word, and a first guess of their probabilities.

    The file's scores fall with a piece's rank; the guess falls with the rank as well, as word
    frequencies do. All single bytes are pieces, so every word has a split.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    weights = {bytes([b]): 0.0 for b in range(256)}
    for i in range(model.get_piece_size()):
        text = model.id_to_piece(i).replace("▁", " ").encode()
        special = model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
        if not special and MARK not in text[1:]:
            weights[text] = 1 / (10 + abs(model.get_score(i)))
    pieces = sorted(weights)
    guess = np.array([weights[p] for p in pieces])
    guess = np.maximum(guess, guess[guess > 0].min())
    return pieces, guess / guess.sum()


def step_hash(hashes: np.ndarray, byte: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (byte.astype(np.uint64) + np.uint64(1))) * ODD
    return mixed ^ (mixed >> np.uint64(32))


def path_sums(size: int, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log sum over all paths from 0 to each of ``size + 1`` places, along edges with log ``weights``."""
    order = np.argsort(ends, kind="stable")
    bounds = np.searchsorted(ends[order], np.arange(size + 2)).tolist()
    starts, weights = starts[order].tolist(), weights[order].tolist()
    sums = [0.0]
    for a, b in zip(bounds[1:], bounds[2:]):
        terms = [sums[start] + weight for start, weight in zip(starts[a:b], weights[a:b])]
        top = max(terms)
        sums.append(top + log(sum([exp(term - top) for term in terms])))
    return np.array(sums)


class Lattice:
    """Finds the pieces inside words."""

    def __init__(self, pieces: list[bytes]):
        self.ids = {piece: i for i, piece in enumerate(pieces)}
        self.longest = max(map(len, pieces))
        known: dict[int, int] = {}  # hash of each beginning of a piece: the piece it is, or -1
        for piece, i in self.ids.items():
            value = np.zeros(1, np.uint64)
            for n in range(len(piece)):
                value = step_hash(value, np.frombuffer(piece[n : n + 1], np.uint8))
                known.setdefault(int(value[0]), -1)
            known[int(value[0])] = i
        self.hashes = np.array(sorted(known), np.uint64)
        self.found = np.array([known[h] for h in self.hashes.tolist()])
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.hashes >> np.uint64(42)] = True

    def pieces_at(self, letters: np.ndarray, starts: np.ndarray, most: int):
        """``(size, rows, pieces)``: the pieces of up to ``most`` bytes that begin at ``starts``, by size.

        ``rows`` are places in ``starts``. Nothing may begin within the last ``most - 1`` letters.
        """
        rows, hashes = np.arange(len(starts)), np.zeros(len(starts), np.uint64)
        for size in range(1, min(self.longest, most) + 1):
            hashes = step_hash(hashes, letters[starts[rows] + size - 1])
            near = self.maybe[hashes >> np.uint64(42)]
            rows, hashes = rows[near], hashes[near]
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            near = self.hashes[at] == hashes
            rows, hashes, at = rows[near], hashes[near], at[near]
            if not len(rows):
                return
            pieces = self.found[at]
            whole = pieces >= 0
            yield size, rows[whole], pieces[whole]

    def edges(self, words: list[bytes]):
        """``(start, end, rows, pieces)``: the pieces of words of one length, by start."""
        size = len(words[0])
        letters = np.frombuffer(b"".join(words), np.uint8)
        first = np.arange(0, len(letters), size)
        for i in range(size):
            for n, rows, pieces in self.pieces_at(letters, first + i, size - i):
                yield i, i + n, rows, pieces

    def long_edges(self, word: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and pieces of all pieces in one long word."""
        letters = np.frombuffer(word + bytes(self.longest), np.uint8)
        found = [(rows, rows + n, pieces) for n, rows, pieces in self.pieces_at(letters, np.arange(len(word)), self.longest)]
        starts, ends, pieces = map(np.concatenate, zip(*found))
        inside = ends <= len(word)
        return starts[inside], ends[inside], pieces[inside]

    def groups(self, words: list[bytes]) -> list[np.ndarray]:
        """Places of words that go through the lattice together."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        edges = np.flatnonzero(np.diff(sizes[order], prepend=-1))
        together = []
        for group in np.split(order, edges[1:]):
            step = 1 if sizes[group[0]] > LONG else 1 << 16
            together += [group[i : i + step] for i in range(0, len(group), step)]
        return together

    def score(self, words: list[bytes], log_probs: np.ndarray) -> np.ndarray:
        """Log probability of each word, a column for each model in ``log_probs`` (pieces by models)."""
        out = np.zeros((len(words), log_probs.shape[1]))
        for group in self.groups(words) if words else ():
            if len(words[group[0]]) > LONG:
                starts, ends, pieces = self.long_edges(words[group[0]])
                size = len(words[group[0]])
                out[group[0]] = [path_sums(size, starts, ends, own[pieces])[-1] for own in log_probs.T]
                continue
            forward, _ = self.forward([words[i] for i in group], lambda rows, pieces: log_probs[pieces], log_probs.shape[1], False)
            out[group] = forward[:, -1]
        return out

    def forward(self, words: list[bytes], weigh, models: int, keep: bool):
        """Log sum over all splits of each beginning of the words; with the edges if ``keep``."""
        sums = np.full((len(words), len(words[0]) + 1, models), -np.inf)
        sums[:, 0] = 0
        edges = []
        for i, j, rows, pieces in self.edges(words):
            sums[rows, j] = np.logaddexp(sums[rows, j], sums[rows, i] + weigh(rows, pieces))
            if keep:
                edges.append((i, j, rows, pieces))
        return sums, edges

    def expected(self, words: list[bytes], times: np.ndarray, models: np.ndarray, log_probs: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``words``, each seen ``times`` and split by its own model."""
        counts = np.zeros(log_probs.shape)
        for group in self.groups(words) if words else ():
            own = models[group]
            if len(words[group[0]]) > LONG:
                starts, ends, pieces = self.long_edges(words[group[0]])
                size, weights = len(words[group[0]]), log_probs[pieces, own[0]]
                before = path_sums(size, starts, ends, weights)
                after = path_sums(size, size - ends, size - starts, weights)[::-1]
                share = np.exp(before[starts] + weights + after[ends] - before[-1])
                np.add.at(counts, (pieces, own[0]), share * times[group[0]])
                continue
            weigh = lambda rows, pieces, own=own: log_probs[pieces, own[rows]][:, None]
            forward, edges = self.forward([words[i] for i in group], weigh, 1, True)
            backward = np.full(forward.shape, -np.inf)
            backward[:, -1] = 0
            total = forward[:, -1]
            for i, j, rows, pieces in reversed(edges):
                after = weigh(rows, pieces) + backward[rows, j]
                backward[rows, i] = np.logaddexp(backward[rows, i], after)
                share = np.exp(forward[rows, i] + after - total[rows])[:, 0] * times[group][rows]
                np.add.at(counts, (pieces, own[rows]), share)
        return counts


def fit(words: DataFrame, models: int, pieces: list[bytes], guess: np.ndarray, rounds: int = 3, prior: float = 1000.0) -> np.ndarray:
    """Log probabilities (pieces by models) that suit ``words(model, word, n)``.

    ``word`` is as the lattice reads it, with its mark. The guess counts as ``prior`` pieces,
    so pieces that never occur keep a small probability. What comes to the driver in a
    round is one number for each piece and model.
    """
    lattice = words.sparkSession.sparkContext.broadcast(Lattice(pieces))
    log_probs = np.log(np.repeat(guess[:, None], models, axis=1))
    for _ in range(rounds):

        @frees_memory
        def count(batches, log_probs=log_probs):
            counts = np.zeros(log_probs.shape)
            for batch in batches:
                model, word, n = batch.columns
                counts += lattice.value.expected(word.to_pylist(), n.to_numpy(), model.to_numpy(), log_probs)
            piece, model = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), pa.array(model), pa.array(counts[piece, model])], ["piece", "model", "n"]
            )

        found = words.select("model", "word", "n").mapInArrow(count, "piece long, model long, n double")
        counts = guess[:, None] * prior + np.zeros(log_probs.shape)
        for row in found.groupBy("piece", "model").agg(F.sum("n").alias("n")).toLocalIterator():
            counts[row.piece, row.model] += row.n
        log_probs = np.log(counts / counts.sum(axis=0))
    return log_probs


def word_table(texts: list[bytes]) -> tuple[list[bytes], list[np.ndarray]]:
    """The distinct lower-case words of ``texts``, and each text's words as places in that list."""
    places: dict[bytes, int] = defaultdict()
    places.default_factory = places.__len__
    find = places.__getitem__
    tokens = [np.fromiter(map(find, text.lower().split()), np.int32) for text in texts]
    return list(places), tokens
