import random
from collections import Counter

import pytest

from claimscope.llm.suffix_dedup import without_repeats


def expected(texts, length):
    """Every window of every text, counted."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        out.append(bytes(b for b, g in zip(d, gone) if not g))
    return out


@pytest.mark.parametrize("length", [40, 400])
def test_removes_what_counting_every_string_finds(spark, length):
    pick = random.Random(length)

    def prose(n):
        return "".join(pick.choice("abcdefgh é\n") for _ in range(n))

    shared = [prose(length + pick.randrange(3 * length)) for _ in range(4)]
    texts = [None, "", "short", "same " * length, "x" * 5 * length, prose(length - 1), *shared[:1] * 3]
    for _ in range(60):  # passages in many documents, each in other surroundings, some edited, some touching
        parts = [prose(pick.randrange(length))]
        for text in pick.sample(shared, 2):
            at = pick.randrange(len(text))
            parts += [text if pick.random() < 0.6 else text[:at] + "#" + text[at + 1 :], prose(pick.choice([0, 1, length]))]
        texts.append("".join(parts))
    texts.append(prose(9 * length))
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(None, None, "y")], "doc_id long, text string, start string").repartition(5)
    got = {r.doc_id: r for r in without_repeats(docs, length).collect()}
    assert len(got) == len(texts) + 1
    for k, kept in enumerate(expected(texts, length)):
        assert bytes(got[k].kept) == kept
        assert got[k].n_bytes == len((texts[k] or "").encode()) == len(kept) + sum(s.stop - s.start for s in got[k].spans)
        assert all(a.stop < b.start for a, b in zip(got[k].spans, got[k].spans[1:]))


def test_equal_rows_of_one_id_repeat_each_other(spark):
    text = "".join(random.Random(3).choice("abcdefgh") for _ in range(500))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text[:399])], "doc_id long, text string")
    assert sorted((r.doc_id, len(r.kept)) for r in without_repeats(docs).collect()) == [(1, 0), (1, 0), (2, 399)]


def test_no_documents(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
