"""How likely a text is: under word counts of the corpus, and under a subword model.

The subword model is a public vocabulary whose piece probabilities are fitted to the
corpus. A text's probability is the sum over all its splits into pieces. No piece reaches
over white space, so that sum is a product over words, and each distinct word is worked out once.

Word counts of a large corpus don't fit into one task. Documents are tokenised in blocks; each
block asks for the counts of its own distinct words, which come back to it in one shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.llm.lattice import END, MARK, Lattice, fit, read_pieces, word_table
from skyfold.llm.memory import frees_memory
from skyfold.llm.storage import stored
from skyfold.llm.text import byte_blocks, utf8

#: Bytes of text in a block.
BLOCK_BYTES = 16 << 20


def tokenised_blocks(docs: DataFrame, held_out: Column) -> DataFrame:
    """Documents as word numbers of their block (``tokens``), and each block's words with their ``place``.

    ``n`` counts a word in the texts that aren't held out. Each text ends with one ``END``.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    @frees_memory
    def tokenise(batches):
        block = TaskContext.get().partitionId() << 33
        for batch in byte_blocks(batches, 2, BLOCK_BYTES):
            words, tokens = word_table(batch.column(2).to_pylist())
            words.append(END)
            tokens = [np.append(t, np.int32(len(words) - 1)) for t in tokens]
            learned = [t for t, out in zip(tokens, batch.column(1).to_pylist()) if not out]
            counts = np.bincount(np.concatenate([np.zeros(0, np.int32), *learned]), minlength=len(words))
            n, m = batch.num_rows, len(words)
            for of_docs, size in ((True, n), (False, m)):
                empty = lambda kind: pa.nulls(size, kind)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(size, block)),
                        batch.column(0) if of_docs else empty(batch.column(0).type),
                        batch.column(1) if of_docs else empty(pa.bool_()),
                        pa.array([t.tobytes() for t in tokens], pa.binary()) if of_docs else empty(pa.binary()),
                        empty(pa.binary()) if of_docs else pa.array(words, pa.binary()),
                        empty(pa.int32()) if of_docs else pa.array(np.arange(m, dtype=np.int32)),
                        empty(pa.int64()) if of_docs else pa.array(counts),
                    ],
                    ["block", "doc_id", "held_out", "tokens", "word", "place", "n"],
                )
            block += 1

    schema = f"block long, doc_id {id_type}, held_out boolean, tokens binary, word binary, place int, n long"
    return docs.select("doc_id", held_out.alias("held_out"), utf8("text")).mapInArrow(tokenise, schema)


def score_documents(docs: DataFrame, held_out: Column, model_file: str) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    Tokens are the lower-cased words and one end. ``base_score`` sums the log10 of their
    smoothed shares of all tokens that aren't ``held_out``; ``n_known`` counts the tokens seen there.
    ``score`` is the log10 probability under the subword model, which learns from the same
    texts. A null text is empty and has only its end. Null ids and repeated rows keep their rows.
    """
    spark = docs.sparkSession
    blocks = stored(tokenised_blocks(docs, held_out), "token-blocks")
    asked = blocks.where("word is not null").select("block", "place", "word", "n")
    totals = stored(asked.groupBy("word").agg(F.sum("n").alias("total")), "word-counts")
    # Both sides are plain tables, so Spark can split a word that very many blocks ask for.
    counted = asked.join(totals, "word").select(F.col("block").alias("of_block"), "place", "word", "total")
    seen = totals.where("total > 0")
    n, v = seen.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count(F.lit(1))).first()

    pieces, guess = read_pieces(model_file)
    marked = F.when(F.col("word") == F.lit(END), F.col("word")).otherwise(F.concat(F.lit(MARK), F.col("word")))
    log_probs = fit(seen.select(F.lit(0).cast("long").alias("model"), marked.alias("word"), F.col("total").alias("n")), 1, pieces, guess)
    shared = spark.sparkContext.broadcast((Lattice(pieces), log_probs))

    def score(texts: pa.Table, words: pa.Table) -> pa.Table:
        lattice, log_probs = shared.value
        order = np.argsort(words.column("place").to_numpy())
        found = words.column("word").to_pylist()
        totals = words.column("total").to_numpy()[order]
        marked = [found[i] if found[i] == END else MARK + found[i] for i in order]
        of_word = lattice.score(marked, log_probs)[:, 0] / np.log(10)
        base = np.log10((totals + 1) / (n + v + 1))
        rows = [
            (len(t), int((totals[t] > 0).sum()), n, float(base[t].sum()), float(of_word[t].sum()))
            for t in (np.frombuffer(x, np.int32) for x in texts.column("tokens").to_pylist())
        ]
        types = [pa.int64()] * 3 + [pa.float64()] * 2
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
        names = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
        return pa.Table.from_arrays([texts.column("doc_id"), texts.column("held_out"), *columns], ["doc_id", "held_out", *names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = blocks.where("tokens is not null").select("block", "doc_id", "held_out", "tokens")
    return (
        texts.groupBy("block")
        .cogroup(counted.groupBy("of_block"))
        .applyInArrow(
            score,
            f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )
