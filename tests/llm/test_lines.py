import random

from skyfold.llm.lines import remove_repeated_lines

rng = random.Random(4)


def plain_removal(docs, run):
    """``docs``: (id, text) in order. Delete every line inside a run of lines that began earlier."""
    seen, out = set(), {}
    windows = []
    for doc, text in docs:
        lines = text.split("\n")
        full = [i for i, x in enumerate(lines) if x.strip()]
        keys = [tuple(lines[i].strip() for i in full[j : j + run]) for j in range(len(full) - run + 1)]
        gone = set()
        for j, key in enumerate(keys):
            if key in seen:
                gone |= set(full[j : j + run])
            seen.add(key)
        left = [x for i, x in enumerate(lines) if i not in gone]
        if not full or set(full) - gone:
            out[doc] = "\n".join(left)
    return out


def test_matches_a_plain_removal(make_docs):
    alphabet = [f"line {i}" for i in range(14)] + ["", "  ", "line 3 "]
    docs = [(i, "\n".join(rng.choices(alphabet, k=rng.randint(0, 40)))) for i in range(60)]
    docs += [(70, docs[3][1]), (71, docs[3][1] + "\nnew end"), (72, "same\n" * 9)]
    found = remove_repeated_lines(make_docs(docs).selectExpr("*", "1 as starts", "2 as row"), run=3)
    assert found.columns[-2:] == ["starts", "row"]
    assert {r.doc_id: r.text for r in found.collect()} == plain_removal(docs, 3)


def test_odd_rows(make_docs):
    text = "a\nb\nc\nd"
    rows = [(1, text), (1, text), (None, text), (None, None), (2, None), (3, ""), (4, "a\nb")]
    found = remove_repeated_lines(make_docs(rows)).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in found) == [
        ("1", text), ("1", text), ("2", "None"), ("3", ""), ("4", "a\nb"), ("None", "None"),
    ]
    assert remove_repeated_lines(make_docs([])).collect() == []


def test_few_lines_go_if_they_hold_many_words_or_are_the_whole_document(make_docs):
    a, b, c = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 60), ("b", 30), ("c", 25)))
    docs = [
        (1, a), (2, f" {a}\n"), (3, f"new\n{a}\nend"),  # one long line
        (4, f"{b}\n\n{c}\nx"), (5, f"y\n{b}\n{c}"), (6, f"{b}\nz\n{c}"),  # long only together
        (7, f"p\n{a}\nshort"), (8, f"{a}\nshort\nq"),  # a short line beside a long one
        (9, "two\nlines"), (10, "two \n\nlines"), (11, "two"), (12, "two"), (13, "two\nlines\nmore"),
    ]
    assert {r.doc_id: r.text for r in remove_repeated_lines(make_docs(docs)).collect()} == {
        1: a, 3: "new\nend", 4: f"{b}\n\n{c}\nx", 5: "y", 6: f"{b}\nz\n{c}", 7: "p\nshort", 8: "q",
        9: "two\nlines", 11: "two", 13: "two\nlines\nmore",
    }
