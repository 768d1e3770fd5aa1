"""Byte-level BPE: documents to token ids and back.

Short texts are encoded as they are. Long ones are cut into overlapping chunks that are
pre-tokenised in parallel. A chunk starts anywhere, so its first pre-tokens may be wrong, but
two neighbours that have one pre-token boundary in common agree from there on. The text is
cut anew at those boundaries, and the pieces are encoded in parallel. If two chunks never
agree (one endless word, say), the rest of that document is encoded in one piece.
"""

from __future__ import annotations

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.llm.memory import frees_memory

#: Splits text into pre-tokens; published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A pre-token that begins so close to a chunk's end may depend on what follows ('re, 've).
UNSURE = 3


class Vocabulary:
    """A rank file. Only its text is shipped to the tasks; each builds the encoder once."""

    def __init__(self, rank_file: str):
        self.ranks = Path(rank_file).read_bytes()

    def encoding(self) -> tiktoken.Encoding:
        pairs = (line.split() for line in self.ranks.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def id_lists(ids: list[list[int]]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)])
    flat = np.concatenate([np.asarray(x, np.int32) for x in ids]) if ids else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))


def encode_texts(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the last column, ``text``, by ``token_ids``. Strings of special tokens are plain text."""
    *kept, text = rows.schema.fields

    @frees_memory
    def run(batches):
        encode = vocabulary.encoding().encode_ordinary
        for batch in batches:
            # A few texts at a time: ids take several times the room of their text.
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = id_lists([encode(x.as_py() or "") for x in part.column(len(kept))])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], ids], [*(f.name for f in kept), "token_ids"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept) + "token_ids array<int>"
    return rows.mapInArrow(run, schema)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, chunk: int = 32768, overlap: int = 1024) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every document; a null text has no tokens.

    Repeated rows and null ids each keep their row. Texts over ``chunk`` characters are
    pre-tokenised in chunks that reach ``overlap`` characters into the next.
    """
    rows = docs.select("doc_id", "text")
    long = F.length("text") > chunk
    short_ids = encode_texts(rows.where(~F.coalesce(long, F.lit(False))), vocabulary)
    return short_ids.unionByName(encode_long(rows.where(long), vocabulary, chunk, overlap))


def boundaries(text: str, final: bool) -> list[int]:
    """Where ``text`` can be cut: pre-tokens begin there, and what comes before keeps its own.

    Not after white space, whose split depends on the next character; and not where text
    beyond the end could still change the pre-tokens.
    """
    found = [m.start() for m in regex.finditer(SPLIT_PATTERN, text)]
    starts = [i for i in found if i == 0 or not text[i - 1].isspace()]
    if final or not found:
        return starts
    last = found[-1]
    return [i for i in starts if i < min(last, len(text) - UNSURE)]


def encode_long(rows: DataFrame, vocabulary: Vocabulary, chunk: int, overlap: int) -> DataFrame:
    id_type = rows.schema["doc_id"].dataType.simpleString()

    @frees_memory
    def cut(batches):
        for batch in batches:
            for key, doc_id, text in zip(*batch.columns):
                text = text.as_py()
                for k, at in enumerate(range(0, len(text), chunk)):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([key.as_py()], pa.int64()),
                            pa.array([doc_id.as_py()], doc_id.type),
                            pa.array([k], pa.int32()),
                            pa.array([at + chunk + overlap >= len(text)], pa.bool_()),
                            pa.array([text[at : at + chunk + overlap]], pa.string()),
                        ],
                        ["key", "doc_id", "k", "final", "text"],
                    )

    @frees_memory
    def pretokenise(batches):
        for batch in batches:
            heads, tails = [], []
            for final, text in zip(batch.column(3), batch.column(4)):
                starts = boundaries(text.as_py(), final.as_py())
                heads.append([i for i in starts if i < overlap])
                tails.append([i - chunk for i in starts if i >= chunk])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32()))],
                [*batch.schema.names, "head", "tail"],
            )

    schema = f"key long, doc_id {id_type}, k int, final boolean, text string"
    chunks = rows.select(F.monotonically_increasing_id().alias("key"), "doc_id", "text").mapInArrow(cut, schema)
    # A long document's chunks go to different tasks.
    marked = chunks.repartition("key", "k").mapInArrow(pretokenise, f"{schema}, head array<int>, tail array<int>")

    doc = Window.partitionBy("key").orderBy("k")
    agreed = F.array_min(F.array_intersect("head", F.lag("tail").over(doc)))
    cuts = marked.withColumn("cut", F.when(F.col("k") == 0, 0).otherwise(agreed)).drop("head", "tail")
    # From the first pair that doesn't agree on, a document is one piece.
    whole = cuts.withColumn("lost", F.max(F.col("cut").isNull()).over(doc))
    begin = F.when(F.col("lost"), 0).otherwise(F.col("cut"))
    end = F.coalesce(F.when(~F.lead("lost").over(doc), F.lead("cut").over(doc)), F.lit(0)) + chunk
    pieces = (
        whole.withColumn("piece", F.sum((~F.col("lost")).cast("int")).over(doc))
        .withColumn("part", F.substring("text", begin + 1, end - begin))
        .groupBy("key", "piece")
        .agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("k", "part"))).alias("parts"))
        .select("key", "piece", "doc_id", F.array_join("parts.part", "").alias("text"))
    )
    encoded = encode_texts(pieces, vocabulary)
    return (
        encoded.groupBy("key")
        .agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("piece", "token_ids"))).alias("all"))
        .select("doc_id", F.flatten("all.token_ids").alias("token_ids"))
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded``, the bytes that the ids stand for, joined."""
    id_type = encoded.schema["doc_id"].dataType.simpleString()

    @frees_memory
    def run(batches):
        decode = vocabulary.encoding().decode_bytes
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = pa.array([decode(x.values.to_numpy().tolist()) for x in part.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {id_type}, token_ids array<int>, decoded binary")


def token_digests(decoded: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: fingerprints to compare encodings by.

    The ids are hashed as decimal numbers joined by one space.
    """
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
