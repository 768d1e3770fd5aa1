"""Words and lines of UTF-8 text, as the corpus jobs of this package count them."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

ODD = np.uint64(0x9E3779B97F4A7C15)


def utf8(name: str) -> Column:
    """The text column as bytes; null reads as the empty text."""
    return F.coalesce(F.col(name), F.lit("")).cast("binary")


def byte_blocks(batches, column: int, size: int):
    """The same rows in batches that are cut where their texts pass another ``size`` bytes."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
        full = np.searchsorted(ends, np.arange(size, ends[-1] if len(ends) else 0, size))
        cuts = np.unique([0, *full, batch.num_rows]).tolist()
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each run of ``width`` neighbouring hashes (needs at least that many)."""
    n = len(values) - width + 1
    out = np.zeros(n, np.uint64)
    for j in range(width):
        out = (out ^ values[j : j + n]) * ODD
        out ^= out >> np.uint64(29)
    return out


def repeated_windows(words: list[bytes], width: int) -> np.ndarray:
    """Which windows of ``width`` words occur twice or more in ``words``; exact.

    Hashes find the candidates; only those are compared as text.
    """
    n = len(words) - width + 1
    found = np.zeros(max(n, 0), bool)
    if n < 2:
        return found
    hashes = window_hashes(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), width)
    ordered = np.sort(hashes)  # much faster than finding the order, which few texts need
    same = ordered[1:] == ordered[:-1]
    if same.any():
        order = np.argsort(hashes)
        alike = np.union1d(order[1:][same], order[:-1][same]).tolist()
        texts = [b" ".join(words[i : i + width]) for i in alike]
        times = Counter(texts)
        found[[i for i, text in zip(alike, texts) if times[text] > 1]] = True
    return found


def covered(starts: np.ndarray, widths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a span that begins at ``starts`` and is ``widths`` long."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + widths, n), -1)
    return np.cumsum(steps[:n]) > 0


def word_spans(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in bytes whose first and last aren't part of one."""
    flags = in_word[data]
    edges = np.flatnonzero(flags[1:] != flags[:-1]) + 1
    return edges[::2], edges[1::2]


#: Masks for the first 0 to 8 bytes of a little-endian number.
FIRST_BYTES = np.array([(1 << (8 * i)) - 1 for i in range(9)], np.uint64)


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word ``data[start:end]``; the same in every process.

    Eight bytes at a time are read for all words together; very long words are hashed singly.
    """
    data += bytes(8)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    sizes = ends - starts
    hashes = sizes.astype(np.uint64) * ODD
    at = np.arange(len(starts))
    for done in range(0, 64, 8):
        at = at[sizes[at] > done]
        if not len(at):
            return hashes
        part = eight[starts[at] + done] & FIRST_BYTES[np.minimum(sizes[at] - done, 8)]
        mixed = (hashes[at] ^ part) * ODD
        hashes[at] = mixed ^ (mixed >> np.uint64(31))
    for i in at[sizes[at] > 64]:
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]])
    return hashes


#: The primes of XXH64.
P1, P2, P3, P4, P5 = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64
)


def rotated(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))


def xxh64_of_spans(data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int, block: int = 1 << 14) -> np.ndarray:
    """XXH64 of each ``data[start:end]``, all together; those over 256 bytes are hashed singly."""
    data += bytes(8)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    parts = [short_xxh64(eight, starts[i : i + block], (ends - starts)[i : i + block], seed) for i in range(0, len(starts), block)]
    hashes = np.concatenate([np.zeros(0, np.uint64), *parts])
    for i in np.flatnonzero(ends - starts > 256).tolist():
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]], seed)
    return hashes


def short_xxh64(eight: np.ndarray, starts: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of spans of up to 256 bytes; ``eight`` has the eight bytes from each position on."""
    mix = lambda sums, read: rotated(sums + read * P2, 31) * P1
    first = np.array([seed], np.uint64)
    hashes = np.repeat(first + P5, len(starts))
    long = np.flatnonzero((sizes >= 32) & (sizes <= 256))
    if len(long):
        lanes = [np.repeat(x, len(long)) for x in (first + P1 + P2, first + P2, first, first - P1)]
        for done in range(0, 256, 32):
            some = np.flatnonzero(sizes[long] >= done + 32)
            if not len(some):
                break
            at = starts[long[some]] + done
            for i, lane in enumerate(lanes):
                lane[some] = mix(lane[some], eight[at + 8 * i])
        joined = sum(rotated(lane, bits) for lane, bits in zip(lanes, (1, 7, 12, 18)))
        for lane in lanes:
            joined = (joined ^ mix(np.uint64(0), lane)) * P1 + P4
        hashes[long] = joined
    hashes += sizes.astype(np.uint64)

    at, left = starts + (sizes & ~31), sizes & 31
    for done in (0, 8, 16):
        some = np.flatnonzero(left >= done + 8)
        hashes[some] = rotated(hashes[some] ^ mix(np.uint64(0), eight[at[some] + done]), 27) * P1 + P4
    at, left = at + (left & ~7), left & 7
    some = np.flatnonzero(left >= 4)
    hashes[some] = rotated(hashes[some] ^ ((eight[at[some]] & FIRST_BYTES[4]) * P1), 23) * P2 + P3
    at, left = at + (left & 4), left & 3
    for done in range(3):
        some = np.flatnonzero(left > done)
        hashes[some] = rotated(hashes[some] ^ ((eight[at[some] + done] & FIRST_BYTES[1]) * P5), 11) * P1
    hashes = (hashes ^ (hashes >> np.uint64(33))) * P2
    hashes = (hashes ^ (hashes >> np.uint64(29))) * P3
    return hashes ^ (hashes >> np.uint64(32))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest value of some window of ``width`` (the last if tied).

    Sequences that share ``width`` values in a row share a chosen position there. A sequence
    shorter than ``width`` counts as one window.
    """
    n = len(values)
    if n == 0:
        return np.zeros(0, np.int64)
    least, at = values, np.arange(n)
    reach, left = 1, min(width, n)
    while reach < left:
        step = min(reach, left - reach)
        a, b = least[:-step], least[step:]
        later = b <= a
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, b, a)
        reach += step
    return np.unique(at)
