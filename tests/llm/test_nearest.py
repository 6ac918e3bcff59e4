import math
import random

from pyspark.sql import functions as F

from claimscope.llm.nearest import nearest


def cosine(a, b):
    return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))


def made_up_vectors(n=400, dims=16):
    pick = random.Random(3)
    rows = [(k, [pick.gauss(0, 1) for _ in range(dims)]) for k in range(n)]
    for k in range(20, 60):  # ties and near ties
        rows[k] = (k, [x * (1 + k) for x in rows[10][1]] if k % 2 else [x + 1e-9 * k for x in rows[10][1]])
    return rows


def test_matches_brute_force(spark):
    rows = made_up_vectors()
    odd = [(500, None), (550, [0.0] * 16), (600, [None] * 16), (650, [math.nan] * 16), (700, [math.inf] + [1.0] * 15), (None, [1.0] * 16), (750, []), (800, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows + odd], "vec_id long, embedding array<double>, score int").repartition(5)
    for group in (1000, 3):  # one group of queries and several
        got = {}
        for r in nearest(table, F.col("vec_id") % 50 == 0, group_queries=group).collect():
            got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
        assert set(got) == {i for i, _ in rows if i % 50 == 0}
        for q, found in got.items():
            own = dict(rows)[q]
            want = sorted((-cosine(own, v), i) for i, v in rows if i != q)[:5]
            assert sorted(found) == [1, 2, 3, 4, 5]
            for rank, (score, _) in enumerate(want, 1):
                vec_id, got_score = found[rank]
                assert abs(got_score + score) < 1e-12 and abs(cosine(own, dict(rows)[vec_id]) + score) < 1e-12


def test_exact_copies_tie_to_the_smaller_id_and_few_rows_are_all_returned(spark):
    table = spark.createDataFrame([(50, [1.0, 1.0]), (9, [2.0, 1.0]), (7, [2.0, 1.0]), (8, [0.0, 1.0])], "vec_id long, embedding array<float>")
    got = nearest(table, F.col("vec_id") % 50 == 0).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [7, 9, 8]
    assert nearest(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
