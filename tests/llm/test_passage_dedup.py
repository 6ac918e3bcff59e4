import random

from claimscope.llm.passage_dedup import repeated_passages, without_repeats


def passage(pick, n=60):
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(4)) for _ in range(n))


def test_repeats_are_found_and_the_first_stays(spark):
    pick = random.Random(1)
    shared, other = passage(pick), passage(pick)
    near = shared.split()
    near[30] = "changed"
    short = passage(pick, 12)
    rows = [
        (1, f"{passage(pick)}\n{short}"), (2, f"intro\n{shared}\n{short}"), (3, f"{' '.join(near)}\n{passage(pick)}"), (4, f"{other}\nmiddle\n{other}"),
        (5, None), (6, ""), (7, shared), (None, other),
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, paragraph int")
    got = {(r.doc_id, r.paragraph): (r.kept, r.kept_doc_id, r.kept_paragraph) for r in repeated_passages(docs).collect()}
    assert {k: v for k, v in got.items() if v[1] == 2} == {(2, 1): (True, 2, 1), (3, 0): (False, 2, 1), (7, 0): (False, 2, 1)}
    assert set(got) == {(2, 1), (3, 0), (7, 0), (4, 0), (4, 2), (None, 0)}
    cleaned = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert cleaned[1] == rows[0][1] and cleaned[2] == rows[1][1] and cleaned[3] == rows[2][1].split("\n")[1]
    assert cleaned[7] == "" and cleaned[5] is None and cleaned[6] == ""
    assert sum(other in (t or "") for t in cleaned.values()) == 1
    assert without_repeats(docs).columns == docs.columns


def test_repeats_in_short_lines_and_inside_longer_lines(spark):
    pick = random.Random(2)
    wrapped, inner = passage(pick), passage(pick, 52)
    lines = "\n".join(" ".join(wrapped.split()[k : k + 10]) for k in range(0, 60, 10))
    rows = [(1, f"{passage(pick)}\n\n{lines}"), (2, f"{lines}\n\n{passage(pick)}"), (3, f"{passage(pick, 9)} {inner} {passage(pick, 9)}"), (4, f"{passage(pick, 200)} {inner} {passage(pick, 68)}")]
    cleaned = {r.doc_id: r.text for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert cleaned[1] == rows[0][1] and cleaned[2] == "\n" + rows[1][1].split("\n")[-1] and cleaned[3] == rows[2][1]
    own = rows[3][1].split()
    assert cleaned[4].split() == own[:200] + own[-68:]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages(docs).count() == 0 and without_repeats(docs).count() == 0


def test_one_document_with_a_repeated_paragraph_and_a_repeat_inside_a_line(spark):
    pick = random.Random(3)
    whole, inner = passage(pick), passage(pick, 60)
    rows = [(1, f"{whole}\n{passage(pick, 100)} {inner} {passage(pick, 90)}"), (2, f"{whole}\n{passage(pick, 200)} {inner} {passage(pick, 80)}")]
    cleaned = {r.doc_id: r.text for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    own = rows[1][1].split("\n")[1].split()
    left = cleaned[2].split()
    assert cleaned[1] == rows[0][1] and whole not in cleaned[2]
    assert left == own[:200] + own[-80:]


def test_every_long_run_stays_only_where_it_comes_first(spark):
    pick = random.Random(4)
    parts = [passage(pick, n) for n in (49, 50, 51, 75, 120)]
    texts = []
    for k in range(40):
        chosen = [pick.choice(parts) for _ in range(3)]
        texts.append((k, f" {passage(pick, 150)} ".join(["", *chosen, ""]).replace("abc", "abc\n")))
    texts += [(40, " ".join(["again and again"] * 60)), (None, texts[3][1]), (41, texts[5][1].upper())]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    whole = {(r.doc_id, r.start is None) for r in repeated_passages(docs, min_words=10**6).filter("NOT kept").collect()}
    assert whole and not any(w for _, w in whole)

    seen, expected = set(), {}
    for doc_id, text in sorted(texts, key=lambda x: (x[0] is not None, x[0])):
        words, cut = text.lower().split(), set()
        for at in range(len(words) - 49):
            run = tuple(words[at : at + 50])
            if run in seen:
                cut.update(range(at, at + 50))
            seen.add(run)
        expected[doc_id] = [w for k, w in enumerate(words) if k not in cut]
    got = {r.doc_id: r.text.lower().split() for r in without_repeats(docs, min_words=10**6).collect()}
    assert got == expected


def test_a_repeated_run_is_one_row(spark):
    pick = random.Random(5)
    shared = passage(pick, 90)
    rows = [(k, f"{passage(pick, 200)} {shared} {passage(pick, 200)}") for k in range(4)]
    rows.append((4, "\n".join(["the same few words"] * 100)))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), min_words=500).collect()
    got = sorted((r.doc_id, r.start, r.n_words, r.kept, r.kept_doc_id) for r in found)
    assert got == [*((k, 200, 90, k == 0, 0) for k in range(4)), (4, 0, 53, True, 4), (4, 4, 396, False, 4)]
