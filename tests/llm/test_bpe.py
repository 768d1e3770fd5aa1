import hashlib
import os
import random

import pytest

from skyfold.llm.bpe import Vocabulary, boundaries, decode_documents, encode_documents, token_digests
from skyfold.llm.queries import rank_file


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(rank_file())


def odd_texts():
    r = random.Random(1)
    alphabet = ["a", "B", "'", "'re", "'ve", " ", "  ", "\n", "\t", "9", "é", "語", "🙂", ".", "#", "<|endoftext|>", " "]
    long = ["".join(r.choices(alphabet, k=r.randint(150, 900))) for _ in range(40)]
    return [None, "", " ", "it's", *long, "x" * 700, " " * 500 + "y", "a b " * 60 + "z" * 400 + " c d" * 90]


def test_ids_equal_a_direct_encoding_and_decode_to_the_text(make_docs, vocabulary):
    texts = odd_texts()
    encode = vocabulary.encoding().encode_ordinary
    docs = make_docs([*enumerate(texts), (None, "no id"), (3, "it's")]).selectExpr("*", "1 as token_ids")
    rows = decode_documents(encode_documents(docs, vocabulary, chunk=100, overlap=30), vocabulary).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.token_ids == encode(text)
        assert bytes(row.decoded) == text.encode()


def test_digests(make_docs, vocabulary):
    encoded = encode_documents(make_docs([(1, "a b c"), (2, None)]), vocabulary)
    found = {r.doc_id: r for r in token_digests(decode_documents(encoded, vocabulary)).collect()}
    ids = " ".join(map(str, vocabulary.encoding().encode_ordinary("a b c")))
    assert found[1].ids_sha256 == hashlib.sha256(ids.encode()).hexdigest()
    assert found[1].decoded_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert (found[2].n_tokens, found[2].ids_sha256) == (0, hashlib.sha256(b"").hexdigest())


def test_boundaries_leave_out_what_later_text_could_change():
    text = "we're here   now"
    full = boundaries(text, final=True)
    for end in range(len(text)):
        assert set(boundaries(text[:end], final=False)) <= set(full)


def test_empty_table(make_docs, vocabulary):
    assert encode_documents(make_docs([]), vocabulary).collect() == []
    assert os.path.exists(rank_file())
