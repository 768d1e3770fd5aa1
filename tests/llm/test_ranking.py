import math
import random
import re
from collections import Counter

import pytest
from oracle import assert_same

from skyfold.llm import queries, ranking
from skyfold.llm.ranking import rank_documents

rng = random.Random(13)
WORDS = [f"w{i}" for i in range(60)] + ["É", "x-y", "Zoë", "W1"]


def terms_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranking(docs, items, most):
    """Score every document for every item."""
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    n, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(terms_of(text))
                if c[t]
            )
            scored += [(-score, doc_id is None, doc_id or 0)] if score > 0 else []
        for rank, (score, null, doc_id) in enumerate(sorted(scored)[:most], 1):
            out.append((item_id, rank, None if null else doc_id, -score))
    return sorted(out, key=repr)


def some(n):
    return " ".join(rng.choices(WORDS, weights=range(1, len(WORDS) + 1), k=n))


@pytest.mark.parametrize("postings, query_bytes", [(2_000_000, 8 << 20), (300, 200)])
def test_equals_scoring_everything(spark, make_docs, monkeypatch, postings, query_bytes):
    monkeypatch.setattr(ranking, "QUERY_BYTES", query_bytes)
    docs = [(i, some(rng.choice([1, 2, 5, 30, 200]))) for i in range(300)]
    docs += [(900, None), (901, ""), (902, "--"), (None, docs[3][1]), (3, docs[3][1]), *((i, "w7 w8") for i in range(910, 940))]
    items = [(i, some(n)) for i, n in enumerate([1, 3, 8, 40])] + [(9, None), (10, "absent"), (11, ""), (None, "w7 w8"), (0, "w7 w8")]
    queries_table = spark.createDataFrame(items, "item_id long, text string")
    table = make_docs(docs).selectExpr("*", "1 as score", "2 as rank").repartition(3)
    indexed = ranking.search_postings
    monkeypatch.setattr(ranking, "search_postings", lambda *given: indexed(*given, index_postings=postings))
    found = rank_documents(table, queries_table, most=7).collect()
    assert sorted(map(tuple, found), key=repr) == plain_ranking(docs, items, 7)


def test_no_documents_or_no_queries(spark, make_docs):
    one = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(make_docs([]), one).collect() == []
    assert rank_documents(make_docs([(1, "a")]), one.limit(0)).collect() == []


def test_query_equals_sql(spark, small_dir):
    assert_same(queries.ranked_documents(spark, small_dir), small_dir, queries.RANKED_DOCUMENTS_SQL)
