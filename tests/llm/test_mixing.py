import random

import pytest

from claimscope.llm.mixing import flight, mix


def level_fill(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Targets by sharing out again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total >= most * sizes[s]}
        for s in over or free:
            target[s] = most * sizes[s] if over else left * weight[s] / total
        left -= sum(target[s] for s in over)
        free = free - over if over else set()
    return target


def test_flight_keeps_both_sums():
    pick = random.Random(1)
    sizes = [pick.randrange(1, 500) for _ in range(900)]
    out = flight(sizes, [0.3] * 900, pick)
    assert sum(0 < x < 1 for x in out) <= 2
    assert sum(out) == pytest.approx(270) and sum(s * x for s, x in zip(sizes, out)) == pytest.approx(0.3 * sum(sizes))


@pytest.mark.parametrize("block_rows", [40, 5000])
def test_sources_reach_their_targets(spark, block_rows):
    pick = random.Random(2)
    rows = []
    for source, n in (("b", 900), ("a", 150), ("é", 60), (None, 200), ("Z", 3), ("empty", 2)):
        rows += [(len(rows) + k, " \t".join(["w"] * pick.randrange(1, 60)) if source != "empty" else None, source, k) for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mix(docs, block_rows=block_rows).collect()
    assert len(got) == len(rows)
    sizes, taken, target = {}, {}, {}
    for r in got:
        assert r.size == len((rows[r.doc_id][1] or "").split()) and r.taken in (0, r.size, 2 * r.size)
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert target == pytest.approx(level_fill(sizes))
    assert all(abs(taken[s] - target[s]) <= 60 for s in sizes)
    assert all(r.source_size == sizes[r.source] for r in got)
    again = mix(docs.repartition(7), block_rows=block_rows).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))


def test_no_documents(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
