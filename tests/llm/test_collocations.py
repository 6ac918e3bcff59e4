"""Phrase collocations against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import Row

from claimscope.llm import collocations as co

TYPES = "doc_id int, text string, lang string, n int, words string"


def expected(rows, least, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = [p for p, a in f.items() if len(p) > 1 and a >= least]
        covered = defaultdict(int)
        for p in found:
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    covered[p[i : i + n]] = max(covered[p[i : i + n]], f[p])
        rows = []
        for p in found:
            a = f[p]
            if 100 * covered[p] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [Row(lang=lang, rank=i, phrase=p.decode(), a=-a, l=l, r=r, n=totals[lang], score=-s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_phrases_match_a_plain_count(spark):
    rng = random.Random(4)
    vocabulary = ["The", "of", "new", "york", "city", "é", "Éa", "x y", "\U0001f600", "ab"]
    rows = []
    for k in range(300):
        words = [w for _ in range(rng.randrange(30)) for w in rng.choice([["New", "York", "city"], [rng.choice(vocabulary)], ["a\tb"], [".", ","]])]
        rows.append((k, rng.choice([" ", "  "]).join(words), rng.choice(["en", "fr", None]), 1, "x"))
    rows += [(900, None, "en", 1, None), (901, "", None, None, None), (902, "  \t", "de", 1, "x"), (903, "a" * 100_000, "de", 1, "x")]
    rows += rows[:20]
    docs = spark.createDataFrame(rows, TYPES)
    for top in (2000, 7):
        assert sorted(co.collocations(docs, least=5, top=top).collect()) == expected(rows, 5, top)


def test_long_texts_small_chunks_and_common_phrases(spark, monkeypatch):
    """A phrase that needs more than a byte of counter, over texts that are split in several goes."""
    rows = [(1, "one two three four, " * 400, "en", 1, ""), (2, "two three " * 300, "en", 1, ""), (3, "one\ntwo", "en", 1, "")]
    monkeypatch.setattr(co, "CHUNK", 100)
    assert b" ".join(w for part in co.words_of(rows[0][1]) for w in part).count(b"one two three four \xff") == 400
    assert sorted(co.collocations(spark.createDataFrame(rows, TYPES)).collect()) == expected(rows, 30)


def test_no_documents(spark):
    assert co.collocations(spark.createDataFrame([], TYPES)).collect() == []


def test_permutation_can_be_undone():
    words = list(np.random.default_rng(1).integers(0, 2**63, (4, 1000)).astype(np.uint64) * np.uint64(2))
    assert (co.unmixed(co.leading(words)) - co.folded(words[1:]) == words[0]).all()


def test_equal_first_words_do_not_merge_different_phrases():
    first, rest = np.array([7, 7, 7, 3], np.uint64), np.array([[1, 2, 1, 1]], np.uint64)
    first, rest, n = co.tallied(first, rest, np.array([1, 1, 1, 5]))
    assert (first.tolist(), rest.tolist(), n.tolist()) == ([3, 7, 7], [[1, 1, 2]], [5, 2, 1])


def test_words_that_are_also_names_of_languages_have_ids_of_their_own():
    ids = co.WordIds(0)
    found = np.concatenate([ids.of([b"en", b"de", co.BREAK], lang) for lang in ("en", "de")])
    assert len(set(found.tolist())) == 5 and (found[[2, 5]] == 0).all() and 1 not in found
