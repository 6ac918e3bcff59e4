import hashlib
import random
import re

from claimscope.llm.decontaminate import contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            for at in range(len(own) - n + 1):
                if own[at : at + n] == w[k : k + n]:
                    hit.update(range(at, at + n))
                    if item_id is not None:
                        found.add(str(item_id))
    ids = sorted(found)
    return len(own), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)


def made_up_rows():
    pick = random.Random(5)
    bag = ["the", "Of", "é", "a1", "É", "tree", "7", "on", "x y"]
    text = lambda n: pick.choice([" ", "--", "\n"]).join(pick.choice(bag) for _ in range(n))
    items = [(k, text(n)) for k, n in enumerate([0, 1, 3, 9, 10, 11, 30, 40])] + [(7, text(12)), (None, text(10)), (20, None)]
    docs = [text(pick.randint(0, 60)) + " " + (items[pick.randrange(9)][1] or "")[: pick.randint(0, 90)] + " " + text(5) for _ in range(60)]
    return [(k, t) for k, t in enumerate(docs)] + [(100, None), (101, ""), (102, "word " * 5000 + items[7][1])], items[2:]


def test_matches_brute_force(spark):
    rows, items = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_hit int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = {i: brute(t, items) for i, t in rows}
    for block_chars in (1 << 20, 60):  # in one pass and in several
        got = contamination(docs, bench, block_chars).collect()
        assert {r.doc_id: tuple(r)[1:6] for r in got} == want
        assert len(got) == len(rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.contaminated for r in contamination(docs, none).collect()] == [False]
    assert contamination(docs.limit(0), none).count() == 0
