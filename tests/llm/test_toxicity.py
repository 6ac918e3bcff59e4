import random
import sys
import tracemalloc

import numpy as np

from claimscope.llm.toxicity import fit, held_out, score, segments
from pyspark.sql import functions as F


def slow_segments(scores):
    """All maximal segments by definition: take the best one (shortest first), then search both sides of it."""
    def within(start, stop):
        best = None
        for a in range(start, stop):
            for b in range(a + 1, stop + 1):
                total = sum(scores[a:b])
                if total > 0 and (best is None or (total, a - b) > (best[0], best[1] - best[2])):
                    best = (total, a, b)
        return within(start, best[1]) + [(best[1], best[2], best[0])] + within(best[2], stop) if best else []
    return within(0, len(scores))


def test_segments_are_the_maximal_ones():
    pick = random.Random(1)
    for _ in range(200):
        scores = [pick.choice([-8, -3, -1, 2, 5, 9]) + pick.random() / 8 for _ in range(pick.randrange(14))]
        found, want = segments(np.array(scores)), slow_segments(scores)
        assert [s[:2] for s in found] == [s[:2] for s in want]
        assert np.allclose([s[2] for s in found], [s[2] for s in want])


def test_segments_take_linear_time():
    def steps(words):
        count = 0

        def trace(frame, event, arg):
            nonlocal count
            count += event == "line"
            return trace

        pick = np.random.default_rng(1)
        scores = pick.choice([-1.0, 0.5], words)
        before = sys.gettrace()
        sys.settrace(trace)
        try:
            segments(scores)
        finally:
            sys.settrace(before)
        return count

    assert steps(16_000) < 2.5 * steps(8_000)


def test_scores_of_unseen_documents(spark):
    pick = random.Random(2)
    plain = ["".join(pick.choice("abcdefgh") for _ in range(3)) for _ in range(200)]
    bad = ["zork", "blag", "quix", "vrump"]  # made up for the test
    rows, toxic = [], []
    for k in range(1200):
        words = [pick.choice(plain) for _ in range(pick.randrange(5, 200))]
        if k % 6 == 0:
            at = pick.randrange(len(words))
            words[at:at] = [pick.choice(bad), pick.choice(plain), pick.choice(bad), pick.choice(bad)]
        rows.append((k, " ".join(words), "x"))
        toxic.append(k % 6 == 0)
    rows += [(5000, None, "x"), (5001, "", None), (None, "abc", "x"), (5002, "zork, BLAG! quix " * 50_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, int(t)) for k, t in enumerate(toxic)] + [(3, 1), (4, None), (None, 1)], "doc_id long, toxic int")
    model = fit(docs, labels.filter(~held_out(F.col("doc_id"))))
    got = {r.doc_id: r for r in score(docs, model).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    unseen = [r.doc_id for r in docs.filter(held_out(F.col("doc_id"))).select("doc_id").collect() if r.doc_id < 1200]
    assert len(unseen) > 150 and np.mean([(got[k].score >= 0.5) == toxic[k] for k in unseen]) > 0.97
    assert got[5000].score == got[5001].score < 0.5 < got[5002].score
    hits = [got[k].passages for k in unseen if toxic[k]]
    assert np.mean([any(p.stop - p.start <= 12 for p in found) for found in hits]) > 0.9


def test_no_documents_and_no_labels(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score < 0.5 for r in score(docs, fit(docs, labels)).collect()] == [True]
    assert score(docs.limit(0), fit(docs.limit(0), labels)).count() == 0


def test_fitting_on_very_many_words_takes_little_memory_here(spark):
    # Made-up words; nearly every word cell gets a count in each half.
    rows = [(i, " ".join(f"w{i % 2}x{k}" for k in range(300_000)), i % 2) for i in range(16)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")
    del rows
    tracemalloc.start()
    try:
        fit(docs, labels)
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()
