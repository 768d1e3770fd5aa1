"""Language identification with one subword model for each language.

Every language has its own probabilities for the pieces of one public vocabulary. A text is
scored by each, with each word summed over all its splits, and the likeliest language wins.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.llm.lattice import MARK, Lattice, fit, read_pieces, word_table
from skyfold.llm.memory import frees_memory
from skyfold.llm.storage import stored
from skyfold.llm.text import utf8

UNKNOWN = "und"


def training_words(docs: DataFrame, most_characters: int) -> DataFrame:
    """``lang``, ``word`` and count ``n`` over labelled documents, sampled to ``most_characters`` a language.

    Documents are drawn by a hash of their text, so the sample doesn't depend on partitions.
    """
    labelled = docs.select("lang", "text").where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.sum(F.length("text")).alias("size"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(F.broadcast(sizes), "lang").where(draw * F.col("size") < most_characters)
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)  # as the texts to be judged
    words = sample.select("lang", F.explode(F.split(lowered, r"[ \t-\r]+")).alias("word")).where("word <> ''")
    return words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))


def identify_languages(docs: DataFrame, held_out: Column, model_file: str, most_characters: int = 10_000_000) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document.

    The models learn from the text and ``lang`` of documents that aren't ``held_out``, from
    ``most_characters`` or so for each language. ``score`` is the probability of the predicted language if
    all are equally likely beforehand. A text without a letter, or a null one, is ``und`` with
    score 0, as is every text if nothing is labelled. Ties go to the first language by name.
    """
    spark = docs.sparkSession
    pieces, guess = read_pieces(model_file)
    words = stored(training_words(docs.where(~F.coalesce(held_out, F.lit(False))), most_characters), "training-words")
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    if languages:
        model = (F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1).alias("model")
        marked = words.select(model, F.concat(F.lit(MARK.decode()), "word").cast("binary").alias("word"), "n")
        log_probs = fit(marked, len(languages), pieces, guess)
    else:
        log_probs = np.zeros((len(pieces), 1))
    shared = spark.sparkContext.broadcast((Lattice(pieces), log_probs))

    @frees_memory
    def predict(batches):
        lattice, log_probs = shared.value
        for batch in batches:
            texts = batch.column(2).to_pylist()
            words, tokens = word_table(texts)
            of_word = lattice.score([MARK + w for w in words], log_probs)
            best, scores = [], []
            for text, places in zip(texts, tokens):
                if not languages or not any(map(str.isalpha, text.decode())):
                    best.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total = of_word[places].sum(axis=0)
                best.append(languages[int(total.argmax())])
                scores.append(float(1 / np.exp(total - total.max()).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", held_out.alias("held_out"), utf8("text"))
    return rows.mapInArrow(predict, f"doc_id {id_type}, held_out boolean, lang_pred string, score double")
