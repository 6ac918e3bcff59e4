"""Bottom-k fingerprints against exact shingle sets, and edited copies against plain slicing."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from claimscope.llm import fingerprints as fp
from claimscope.llm.shingles import WordHashes

HASHES = WordHashes()


def text(rng, n):
    return " ".join(rng.choice("abcdefghijklmnop") + str(rng.randrange(50)) for _ in range(n))


def shingles(t):
    words = t.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_estimates_are_close_to_the_truth():
    rng = random.Random(3)
    errors = []
    for _ in range(40):
        shared, a, b = text(rng, rng.randrange(2000)), text(rng, rng.randrange(1, 2000)), text(rng, rng.randrange(1, 2000))
        x, y = shared + " " + a, shared + " " + b
        p, q = (fp.sketch(t, HASHES) for t in (x, y))
        s, t = shingles(x), shingles(y)
        errors.append((fp.resemblance(p, q) - len(s & t) / len(s | t), fp.containment(p, q) - len(s & t) / len(s), fp.distinct_shingles(p) / len(s) - 1))
    errors = np.abs(errors)
    assert (errors.mean(axis=0) < [0.03, 0.06, 0.08]).all() and errors.max() < 0.3


def test_parts_merge_and_write(monkeypatch):
    rng = random.Random(4)
    a, b = text(rng, 900), text(rng, 700)
    p, q = fp.sketch(a, HASHES), fp.sketch(b, HASHES)
    exact = np.unique(np.concatenate([p, q]))[: fp.SIZE]
    assert (fp.merged(p, q) == exact).all() and (fp.read(fp.written(p)) == p).all()
    monkeypatch.setattr(fp, "CHUNK", 50)
    assert (fp.sketch(a, HASHES) == p).all()
    assert len(fp.sketch("one two", HASHES)) == 1 and len(fp.sketch(" \n", HASHES)) == 0
    same = fp.smallest(np.repeat(np.arange(300, dtype=np.uint64), 40))
    assert same.tolist() == list(range(fp.SIZE))


def test_columns(spark):
    docs = spark.createDataFrame([(1, "A b c d e f", "x"), (2, "a  b c d e f", None), (None, None, "x")], "doc_id int, text string, other string")
    found = fp.fingerprints(docs, ["text", "other"], {"near": ("text", "other")})
    a, b = F.col("text_fingerprint"), F.col("other_fingerprint")
    none, one, two = found.select("doc_id", a, fp.n_distinct(a), fp.likeness(a, b), fp.contained(b, a), "near").orderBy("doc_id").collect()
    assert one[1] == two[1] and none[1] == ""
    assert [r[2:] for r in (none, one, two)] == [(0, 0, 0, 0), (2, 0, 0, 0), (2, 0, 1, 0)]
    assert fp.fingerprints(docs.limit(0)).columns == ["doc_id", "other", "text_fingerprint"] and fp.fingerprints(docs.limit(0)).isEmpty()
