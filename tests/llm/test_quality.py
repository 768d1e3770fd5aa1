import base64
import random
import re
import string

from skyfold.llm.quality import keep_good_documents, letter_bytes, measure_quality
from skyfold.llm.text import repeated_windows

rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(2000)]


def prose(n, seed=0):
    """Made-up words in random order."""
    r = random.Random(seed)
    return " ".join(r.choices(VOCABULARY, k=n))


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = (text or "").split("\n")
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines)),
        len(inside),
    )


def test_counts_match_a_plain_reading(spark, make_docs):
    passage = prose(12, 9)
    texts = [
        None, "", " \n\t", "one", "é ü #a |b|\x0b<c>\x85d", f"{passage}\n{passage}\nx y\nx y\n\n\n", prose(40),
        "a " * 50, f"{prose(60, 1)} {passage} {prose(60, 2)} {passage}", " a  b\r\nb\r\nb",
    ]
    docs = make_docs([(i, t) for i, t in enumerate(texts)] + [(None, "x y"), (3, "one")])
    rows = measure_quality(docs).collect()
    assert len(rows) == len(texts) + 2
    found = {r.doc_id: tuple(r)[1:6] for r in rows}
    for i, text in enumerate(texts):
        assert found[i] == plain_counts(text), text


def test_keeps_prose_and_rejects_repetitive_or_incompressible_text(make_docs):
    noise = "".join(rng.choices([chr(c) for c in range(33, 127)] + [" "], k=6000))
    docs = make_docs(
        [
            (1, prose(30)), (2, prose(400)), (3, prose(9000)),
            (4, " ".join(w for word in VOCABULARY[:40] for w in [word] * 6)),  # each word six times
            (5, noise), (6, prose(1500) + "\n" + " ".join(["spam"] * 1500)), (7, None), (8, "too short"),
        ]
    )
    assert sorted(r.doc_id for r in keep_good_documents(docs).collect()) == [1, 2, 3]
    assert {r.doc_id for r in measure_quality(docs).collect() if r.kept} == {1, 2, 3}


def test_rejects_encoded_text_of_any_length(make_docs):
    """The encoded texts are random bytes and tokens made up for the test."""
    texts = []
    for size in (300, 380, 450, 511, 600, 767, 900, 1023, 1200, 1600, 2047, 2500, 3200, 4000, 4095, 4200, 9000):
        for _ in range(10):
            code = base64.b64encode(rng.randbytes(size)).decode()
            width = min(76, size // 22)  # at least 20 words
            texts.append("\n".join(code[i : i + width] for i in range(0, size, width + 1))[:size])
            tokens = ("".join(rng.choices(string.ascii_letters + string.digits, k=12)) for _ in range(size // 12))
            texts.append(" ".join(tokens)[:size])
    rows = measure_quality(make_docs(list(enumerate(texts)))).collect()
    assert not [(len(texts[r.doc_id]), r.ratio) for r in rows if r.kept]
    assert sum(not r.base_failed for r in rows) > 300  # so it's the ratio that rejects them


def test_limits_suit_every_alphabet(make_docs):
    """Made-up texts, good, repetitive or encoded, with their letters replaced one for one."""
    texts = [prose(n, n) for n in range(45, 1500, 60)]
    texts += [" ".join(w for word in VOCABULARY[i : i + 40] for w in [word] * 6) for i in range(0, 200, 40)]
    texts += [base64.b64encode(rng.randbytes(n)).decode() for n in (500, 2000, 9000)]
    texts[-3:] = ["\n".join(t[i : i + 30] for i in range(0, len(t), 30)) for t in texts[-3:]]
    latin = string.ascii_letters + string.digits
    alphabets = [latin] + ["".join(chr(first + i) for i in range(62)) for first in (0x430, 0x915, 0xE01, 0x10A0)]
    rows = [(100 * k + i, t.translate(str.maketrans(latin, letters))) for k, letters in enumerate(alphabets) for i, t in enumerate(texts)]
    kept = {r.doc_id for r in measure_quality(make_docs(rows)).collect() if r.kept}
    good = {i for i in kept if i < 100}
    assert good == set(range(len(texts) - 8))
    assert kept == {100 * k + i for k in range(len(alphabets)) for i in good}


def test_letter_bytes():
    assert letter_bytes(b"plain") == b"plain"
    assert letter_bytes("aéè é".encode()) == b"a\x80\x01\xe9\xe8 \xe9"
    assert len(letter_bytes("कखग घ".encode())) == 5 + 2
    assert len(letter_bytes("漢字文書".encode())) == 12


def test_kept_rows_keep_all_columns_and_clashing_names(make_docs):
    docs = make_docs([(1, prose(50))]).selectExpr("*", "7 as kept", "'x' as ratio")
    assert keep_good_documents(docs).collect() == docs.collect()
    assert measure_quality(docs).first().kept is True
    assert measure_quality(docs.limit(0)).count() == 0


def test_repeated_windows_is_exact():
    words = [b"a", b"b", b"c", b"a", b"b", b"c", b"a"]
    assert repeated_windows(words, 3).tolist() == [True, True, False, True, True]
    assert repeated_windows(words[:3], 3).tolist() == [False]
