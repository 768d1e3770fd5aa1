"""From raw documents to token ids: the stages of the corpus pipeline, in order.

Each stage takes ``(spark, docs, data_dir)`` and works on what the one before has kept. All
but the last return rows of the documents table. ``run`` stores each stage's result, so a
lost executor never sends the job back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.llm import bpe, contamination, lines, quality, queries, simhash
from skyfold.llm.storage import stored
from skyfold.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without runs of lines that occur earlier."""
    return lines.remove_repeated_lines(docs, run=3)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle=4, distance=4)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't contaminated by the benchmark table."""
    return contamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"), width=13)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``text``, decoded from the ids."""
    vocabulary = bpe.Vocabulary(queries.rank_file())
    decoded = bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", "token_ids", decoded["decoded"].cast("string").alias("text"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_documents),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
