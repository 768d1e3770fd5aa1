import random
import re

from pyspark.sql import functions as F

from skyfold.llm.secrets import RULES, Rule, scan_documents, span_text

# All credentials here are made up for the test.
rng = random.Random(2)
PARTS = [
    "password", "Secret", "api_key", "APIKEY", "token", " ", "=", ":", "'", '"', "abc", "hunter2", "AKIA", "ABCDEFGH1234", "12", "é", "🙂",
    "deadbeef", "0123456789ab", "\n", "ghp_", "x" * 36, "passwd", "K", "ſ", "-----BEGIN RSA PRIVATE KEY-----",
]


def plain_spans(text):
    ascii_word = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 1, m.end(), "assign") for m in re.finditer(ascii_word, text, re.ASCII) if len(m[2]) >= 6]
    found += [(m.start(), 2, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 3, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    found += [(m.start(), 4, m.end(), "format") for m in re.finditer(RULES[3].pattern, text)]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_spans_match_a_plain_search(make_docs, tmp_path):
    texts = [None, "", "secret=token:abcdefgh", "password = 'hunter22'", *("".join(rng.choices(PARTS, k=rng.randint(1, 60))) for _ in range(400))]
    docs = make_docs([*enumerate(texts), (None, "token=abcdefgh"), (3, texts[3]), (900, texts[3])]).selectExpr("*", "1 as blob")
    rows = scan_documents(docs, str(tmp_path / "ledger")).select("doc_id", span_text(F.col("spans")).alias("s")).collect()
    assert len(rows) == len(texts) + 3
    found = {r.doc_id: r.s for r in rows}
    assert found[None] == "assign:0:14" and found[900] == found[3] == "assign:0:20"
    for i, text in enumerate(texts):
        assert found[i] == plain_spans(text or ""), text


def test_only_unseen_pairs_of_text_and_rule_are_scanned(spark, make_docs, tmp_path):
    ledger = str(tmp_path / "ledger")
    scan = lambda rows, rules: {r.doc_id: r.s for r in scan_documents(make_docs(rows), ledger, rules).select("doc_id", span_text(F.col("spans")).alias("s")).collect()}
    size = lambda: spark.read.parquet(ledger).count()
    one, two = Rule("a", 1, "a+"), Rule("b", 1, "b+")
    assert scan([(1, "aab"), (2, "aab"), (3, "b")], (one,)) == {1: "a:0:2", 2: "a:0:2", 3: ""}
    assert size() == 2
    assert scan([(4, "aab")], (one,)) == {4: "a:0:2"} and size() == 2  # nothing new
    assert scan([(1, "aab"), (5, "bb")], (one, two)) == {1: "a:0:2,b:2:3", 5: "b:0:2"}
    applied = sorted((r.blob[:0] or len(r.spans), r.applied) for r in spark.read.parquet(ledger).collect())
    assert applied == [(0, ["a@1"]), (1, ["a@1"]), (1, ["a@1", "b@1"]), (1, ["b@1"])]
    assert scan([(1, "aab")], (Rule("a", 2, "aab"),)) == {1: "a:0:3"}  # a changed rule replaces its findings
    assert scan([], (one,)) == {}
