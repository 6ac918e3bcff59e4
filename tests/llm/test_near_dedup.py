import random

from claimscope.llm.components import components
from claimscope.llm import banding
from claimscope.llm.near_dedup import near_duplicates
from claimscope.llm.shingles import WordHashes, aligned_similarity, labelled, shingles


def made_up_text(pick, n):
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(4)) for _ in range(n))


def edited(pick, text, edits):
    words = text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = "changed" + str(pick.random())
    return " ".join(words)


def test_groups_copies_and_edited_copies_only(spark):
    pick = random.Random(1)
    base = [made_up_text(pick, 300) for _ in range(12)]
    rows, want = [], {}
    for k, text in enumerate(base):
        for j in range(1 + k):  # groups of 1 to 12 near copies
            rows.append((100 * k + j, edited(pick, text, 3) if j else text))
            want[100 * k + j] = 100 * k
    rows.append((5000, base[3].upper().replace(" ", "  ")))
    want[5000] = 300
    half = base[5].split()
    rows.append((5001, " ".join(half[:150]) + " " + made_up_text(pick, 150)))  # half a copy is no copy
    rows.append((5002, " ".join(half[150:] + half[:150])))  # the same words in another order
    rows += [(6000, "two words"), (6001, "Two words"), (6002, "two others"), (7000, None), (7001, ""), (7002, " \n"), (None, "x y"), (8000, "same " * 4000), (8001, "same " * 3990)]
    want |= {i: i for i in (5001, 5002, 6000, 6002, 7000, 7001, 7002, 8000)} | {6001: 6000, None: None, 8001: 8000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string")
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.class_id for r in got} == want


def test_one_large_group_and_repeated_rows(spark):
    pick = random.Random(2)
    text = made_up_text(pick, 200)
    rows = [(k, edited(pick, text, k % 3)) for k in range(600)] + [(4, text), (4, text)]
    assert {r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {0}


def test_copies_that_are_alike_only_through_their_original(spark):
    pick = random.Random(3)
    text = made_up_text(pick, 300)
    rows = [(700, text)] + [(k, edited(pick, text, 6)) for k in range(700)]
    assert {r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == {0}


def test_pairs_among_many_texts_of_one_template(spark):
    pick = random.Random(4)
    template, rows, want = made_up_text(pick, 200), [], {}
    for k in range(0, 800, 2):
        own = f"{template} {made_up_text(pick, 60)}"
        rows += [(k, own), (k + 1, edited(pick, own, 5))]
        want |= {k: k, k + 1: k}
    assert {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()} == want


def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch):
    """Texts of all lengths around one common passage, which makes up a tenth to nearly all of them."""
    pick = random.Random(6)
    common, rows = made_up_text(pick, 70), []
    for k in range(0, 260, 2):
        text = f"{common} {made_up_text(pick, pick.choice([3, 8, 12, 16, 20, 40, 300]))}"
        rows += [(k, text), (k + 1, edited(pick, text, pick.randrange(4)))]
    pairs = []
    original = banding.all_pairs
    monkeypatch.setattr(banding, "all_pairs", lambda *args: pairs.append(original(*args)) or pairs[-1])
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    hashes = WordHashes()
    read = [labelled(shingles(hashes.of(text))) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if group[a] != group[b] and aligned_similarity(read[b], read[a], 0.8) >= 0.8:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert got == dict(enumerate(group))
    assert len(set(group)) > 50 and pairs and pairs[0].count() < 3 * len(rows)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(0, 40)]
    edges = chain + [(100, k) for k in range(101, 130)] + [(200, 200), (301, 300), (300, 301), (None, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(got[k] == 0 for k in range(41))
    assert all(got[k] == 100 for k in range(101, 130)) and got[301] == got[300] == 300 and 200 not in got
