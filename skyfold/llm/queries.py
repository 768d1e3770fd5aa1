"""The corpus jobs over the tables of a data folder, each ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm import (
    bpe,
    clusters,
    contamination,
    language,
    likelihood,
    lines,
    passages,
    quality,
    ranking,
    secrets,
    sharding,
    simhash,
    subwords,
)
from skyfold.session import fresh_work_dir
from skyfold.sources.tables import read_table


def rank_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_file() -> str:
    """The subword vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fold(folds: int):
    """Deals documents into ``folds`` by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % folds


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def token_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again; digests of both."""
    vocabulary = bpe.Vocabulary(rank_file())
    encoded = bpe.encode_documents(documents(spark, data_dir), vocabulary)
    return bpe.token_digests(bpe.decode_documents(encoded, vocabulary))


def quality_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its words, lines and compression ratios."""
    return quality.measure_quality(documents(spark, data_dir))


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 8 shuffled shards of equal row counts."""
    return sharding.assign_shards(documents(spark, data_dir), shards=8)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints are linked by 4 differing bits or fewer."""
    return simhash.group_near_duplicates(documents(spark, data_dir), shingle=4, distance=4)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark passages of 13 words, and in which items."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = contamination.search_benchmark(docs, read_table(spark, data_dir, "benchmark"), width=13)
    return found.select(
        "row.doc_id",
        "n_words",
        contamination.words_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
        "longest_match",
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without runs of three or more lines, or of many words, that occur earlier."""
    return lines.remove_repeated_lines(documents(spark, data_dir), run=3)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that stand in several documents, in each of them."""
    return passages.find_repeated_passages(documents(spark, data_dir), least_words=50)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts, places, and a digest of those by the three basic rules.

    It starts a ledger of its own; a job that runs again and again passes its ledger to
    ``secrets.scan_documents``.
    """
    found = secrets.scan_documents(documents(spark, data_dir), fresh_work_dir(spark, "secret-ledger"))
    basic = ("assign", "access", "hex")

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    of_basic = F.filter("spans", lambda s: s["kind"].isin(*basic))
    return found.select(
        "doc_id",
        *map(count, basic),
        F.sha2(secrets.span_text(of_basic).cast("binary"), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document by word counts and by a subword model; a seventh is held out."""
    return likelihood.score_documents(documents(spark, data_dir), fold(7) == 2, piece_file())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth is held out from learning."""
    return language.identify_languages(documents(spark, data_dir), fold(5) == 0, piece_file())


def piece_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to subword ids and decode them again; digests of both."""
    vocabulary = subwords.PieceVocabulary(piece_file())
    encoded = subwords.encode_documents(documents(spark, data_dir), vocabulary)
    return bpe.token_digests(subwords.decode_documents(encoded, vocabulary))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all embeddings of 64 components into 8 clusters, after 10 rounds of k-means."""
    return clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"), size=64, clusters=8, rounds=10)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that fit each benchmark item best, by the terms they share."""
    return ranking.rank_documents(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), most=10)


#: The result of ``ranked_documents``.
RANKED_DOCUMENTS_SQL = r"""
with terms as (
    select doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from documents
),
postings as (select doc_id, term, count(*) as tf from terms group by all),
lengths as (select doc_id, sum(tf)::hugeint as n from postings group by all),
totals as (select count(*) as docs, sum(n)::hugeint as terms from lengths),
weights as (
    select term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::bigint as w
    from postings, totals group by term
),
asked as (
    select distinct item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from benchmark
),
scores as (
    select item_id, doc_id,
        sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // terms))))::bigint as score
    from asked join postings using (term) join weights using (term) join lengths using (doc_id), totals
    group by all
)
select item_id, (row_number() over best)::int as rank, doc_id, score
from scores where score > 0
window best as (partition by item_id order by score desc, doc_id)
qualify rank <= 10
"""
