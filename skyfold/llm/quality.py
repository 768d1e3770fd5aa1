"""Quality rules: simple counts, and how well zstandard compresses a text.

Repetitive text compresses far better than prose, and encoded or random bytes far worse.
Short texts compress less, so the accepted band depends on the length. A text is also cut
into fixed chunks, so a long document with a repetitive or incompressible part is found
although its overall ratio looks normal.

UTF-8 spends up to three bytes on a letter of some alphabets, most of which compress to nothing.
Texts are measured in a form that takes one byte for a letter of any alphabet, so that the same
limits suit all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.memory import frees_memory, small_batches
from skyfold.llm.text import covered, repeated_windows, utf8

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
#: What is left of UTF-8 text without these bytes is one byte for each character of its words.
NOT_A_WORD_CHARACTER = SPACES + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class CompressionRules:
    """Accepted ratios of text bytes (in the form of ``letter_bytes``) to compressed bytes.

    ``bands``: (bytes below which the band holds, least ratio, largest ratio); the last has
    no upper length. Prose has a ratio of about 1.4 at 300 bytes and 2 to 3 from a few
    thousand on; repeated sentences pass 4 soon. Wrapped base64 and random tokens of letters
    and digits reach 1.16 at 400 bytes, 1.20 at 512, 1.26 at 800, 1.28 at 1,000 and 1.35 in
    long texts. Each least ratio is just above what they reach at the band's upper end.
    """

    level: int = 3
    bands: tuple[tuple[float, float, float], ...] = (
        (256, 0.0, 2.6),
        (384, 1.17, 3.0),
        (512, 1.22, 3.0),
        (768, 1.27, 3.0),
        (1024, 1.3, 3.0),
        (2048, 1.35, 3.5),
        (4096, 1.4, 3.5),
        (float("inf"), 1.4, 4.0),
    )
    chunk_bytes: int = 4096
    #: A text fails if more than this share of its chunks is outside the chunk's own band.
    bad_chunk_share: float = 0.2

    def accepts(self, n_bytes: int, ratio: float) -> bool:
        low, high = next((low, high) for below, low, high in self.bands if n_bytes < below)
        return low <= ratio <= high


MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, bad_chunks double"
)


def letter_bytes(text: bytes) -> bytes:
    """The text with one byte for each character of the block of 128 code points in use.

    ASCII stays as it is. Other characters keep their lower seven bits; two bytes for the block
    go before a character of another block than the last. Characters of large scripts, which
    jump between blocks and say more each, so take about three bytes, as in UTF-8.
    """
    if text.isascii():
        return text
    points = np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
    beyond = np.flatnonzero(points > 127)
    blocks = points[beyond] >> 7
    moved = np.diff(blocks, prepend=np.uint32(0)) != 0
    letters = np.where(points > 127, points & 127 | 128, points).astype(np.uint8)
    at, blocks = beyond[moved], blocks[moved]
    return np.insert(letters, np.repeat(at, 2), np.stack([blocks >> 8 | 128, blocks & 255], axis=1).ravel().astype(np.uint8)).tobytes()


def measure(text: bytes, rules: CompressionRules, compress) -> tuple:
    """The values of ``MEASURES`` for one text."""
    words = text.split()
    n_words = len(words)
    seen: set[bytes] = set()
    n_dup_lines = 0
    for line in text.split(b"\n"):
        if line in seen:
            n_dup_lines += 1
        elif line.strip(SPACES):
            seen.add(line)
    starts = np.flatnonzero(repeated_windows(words, 8))
    n_repeat = int(covered(starts, 8, n_words).sum()) if len(starts) else 0
    base_failed = n_words < 20 or 100 * n_repeat > 30 * n_words

    ratio, bad = None, None
    form = letter_bytes(text)
    if text:
        ratio = len(form) / len(compress(form))
        # A last chunk of under half the size joins the one before it.
        cuts = list(range(0, max(len(form) - rules.chunk_bytes // 2, 1), rules.chunk_bytes)) + [len(form)]
        chunks = [form[a:b] for a, b in zip(cuts, cuts[1:])] if len(cuts) > 2 else []
        bad = sum(not rules.accepts(len(c), len(c) / len(compress(c))) for c in chunks) / max(len(chunks), 1)
    kept = not base_failed and rules.accepts(len(form), ratio) and bad <= rules.bad_chunk_share
    return (
        n_words,
        len(text.translate(None, NOT_A_WORD_CHARACTER)),
        len(text) - len(text.translate(None, SYMBOLS)),
        n_dup_lines,
        n_repeat,
        base_failed,
        kept,
        ratio,
        bad,
    )


def measure_quality(docs: DataFrame, rules: CompressionRules = CompressionRules()) -> DataFrame:
    """``doc_id`` and the quality measures of every document, in one pass without a shuffle.

    A null text has no words and fails, as does an empty one (``ratio`` is null). Every row
    gets a row, so repeated rows and null ids stay.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = [part.split()[0] for part in MEASURES.split(", ")]

    @frees_memory
    def run(batches):
        compress = zstandard.ZstdCompressor(level=rules.level).compress
        for batch in small_batches(batches):
            rows = [measure(text.as_py(), rules, compress) for text in batch.column(1)]
            columns = [pa.array(c) for c in zip(*rows)] if rows else []
            if rows:
                types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(c.cast(t) for c, t in zip(columns, types))], ["doc_id", *names]
                )

    return docs.select("doc_id", utf8("text").alias("text")).mapInArrow(run, f"doc_id {id_type}, {MEASURES}")


def keep_good_documents(docs: DataFrame, rules: CompressionRules = CompressionRules()) -> DataFrame:
    """The rows of ``docs`` whose text passes the quality rules, with all their columns."""
    place = docs.columns.index("text")

    @frees_memory
    def run(batches):
        compress = zstandard.ZstdCompressor(level=rules.level).compress
        for batch in small_batches(batches):
            texts = (text.as_py() or "" for text in batch.column(place))
            yield batch.filter(pa.array([measure(t.encode(), rules, compress)[6] for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
