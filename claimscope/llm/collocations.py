"""Phrase collocations: word runs that occur together far more often than their parts suggest.

Phrases are counted exactly in counting quotient filters. The word ids of a phrase are permuted, which can be
undone; the leading bits (the quotient) name a run, the run stores the remainder of each phrase in full, sorted,
and a small counter. Every task fills filters for its own texts; filters of equal quotient are merged by shuffle.

A phrase can only be frequent if both phrases that it extends are. Each length is therefore counted after a sieve of
the frequent phrases one word shorter: a bitmap of fixed size, whose false hits cost time but change no count.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimscope.llm.tables import saved

#: Lower-cases A-Z, turns the marks that end a piece into line feeds and tabs into spaces. Other bytes stay.
ENDS = b".,;:!?\n\x0b\x0c\r"
BYTES = bytes.maketrans(bytes(range(65, 91)) + ENDS + b"\t", bytes(range(97, 123)) + b"\n" * len(ENDS) + b" ")
#: Stands between pieces; UTF-8 has no such byte.
BREAK = b"\xff"
#: Bytes of a text that are split in one go, words kept in memory and words counted in one go.
CHUNK, KNOWN, GATHERED = 1 << 22, 1 << 19, 1 << 22
#: Bits of the sieve and of one slice of it.
SIEVE_BITS, SLICE_BITS = 27, 17
#: Phrases of one quotient, at most about this many before they are merged.
RUN_BITS = 18
U = np.uint64
STEPS = ((U(32), U(0xD6E8FEB86659FD93)), (U(29), U(0x9E3779B97F4A7C15)))


def mixed(x: np.ndarray) -> np.ndarray:
    """A permutation of all 64-bit numbers that spreads every bit."""
    for shift, factor in STEPS:
        x = (x ^ (x >> shift)) * factor
    return x ^ (x >> U(32))


def unmixed(x: np.ndarray) -> np.ndarray:
    """Undo `mixed`."""
    x = x ^ (x >> U(32))
    for shift, factor in reversed(STEPS):
        x = x * U(pow(int(factor), -1, 2**64))
        x = x ^ (x >> shift) ^ (x >> (shift + shift))
    return x


def folded(rest: list[np.ndarray]) -> np.ndarray | np.uint64:
    out = U(0)
    for x in rest:
        out = mixed(x + out * U(3))
    return out


def leading(words: list[np.ndarray]) -> np.ndarray:
    """What the permutation makes of the first word; the others stay as they are, so it can be undone."""
    return mixed(words[0] + folded(words[1:]))


def words_of(text: str) -> Iterator[list[bytes]]:
    """The words of a text, in lists of bounded length, with a `BREAK` between pieces and one at the end."""
    data = text.encode("utf-8", "replace").translate(BYTES)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + CHUNK) if at + CHUNK < len(data) else -1
        end = end if end >= 0 else len(data)
        yield data[at:end].replace(b"\n", b" \xff ").split()
        at = end
    yield [BREAK]


class WordIds(dict):
    """Word -> 64-bit hash; forgets all when it is full."""

    def __init__(self, seed: int):
        super().__init__({BREAK: 0})
        self.salt = seed.to_bytes(8, "little")

    def __missing__(self, word: bytes) -> int:
        if len(self) > KNOWN:
            self.clear()
            self[BREAK] = 0
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8, salt=self.salt).digest(), "little") or 1
        return value

    def of(self, words: list[bytes], lang: str) -> np.ndarray:
        """One id per word, different from language to language; 0 for a break."""
        found = np.fromiter(map(self.__getitem__, words), U, len(words))
        own = U(int.from_bytes(hashlib.blake2b(lang.encode("utf-8", "replace"), digest_size=8, person=b"language").digest(), "little"))
        return np.where(found == 0, U(0), np.maximum(mixed(found ^ own), U(1)))


def word_counts(texts: DataFrame, seed: int) -> DataFrame:
    """lang, word, id and n, its occurrences, for every word of `texts` (lang, text)."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = WordIds(seed)
        found: dict[str, Counter] = defaultdict(Counter)

        def told() -> Iterator[pd.DataFrame]:
            for lang, counter in found.items():
                del counter[BREAK]
                words = list(counter)
                yield pd.DataFrame({
                    "lang": lang, "word": [w.decode() for w in words], "id": ids.of(words, lang).view(np.int64), "n": np.fromiter(counter.values(), np.int64, len(words)),
                })
            found.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for words in words_of(text):
                    found[lang].update(words)
            if sum(map(len, found.values())) > KNOWN:
                yield from told()
        yield from told()

    parts = texts.mapInPandas(split, "lang string, word string, id long, n long")
    return saved(parts.groupBy("lang", "word", "id").agg(F.sum("n").alias("n")), "words")


def sieve(phrases: DataFrame) -> np.ndarray:
    """A bitmap with the places of all `phrases` (words) set. It has the same size for any number of phrases."""
    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                words = np.stack(batch["words"]).view(U).T
                yield pd.DataFrame({"place": (leading(list(words)) & U((1 << SIEVE_BITS) - 1)).astype(np.int64)})

    def bits(group: pd.DataFrame) -> pd.DataFrame:
        part = np.zeros(1 << SLICE_BITS, bool)
        part[group["place"] & ((1 << SLICE_BITS) - 1)] = True
        return pd.DataFrame({"slice": group["part"].iloc[:1], "bits": [np.packbits(part).tobytes()]})

    out = np.zeros(((1 << SIEVE_BITS - SLICE_BITS), 1 << SLICE_BITS - 3), np.uint8)
    found = phrases.select("words").mapInPandas(places, "place long").distinct().withColumn("part", F.shiftright("place", SLICE_BITS))
    for row in found.groupBy("part").applyInPandas(bits, "slice long, bits binary").collect():
        out[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def hit(bitmap: np.ndarray, first: np.ndarray) -> np.ndarray:
    place = first & U((1 << SIEVE_BITS) - 1)
    return (bitmap[place >> U(3)] >> (U(7) - (place & U(7))).astype(np.uint8)) & np.uint8(1) == 1


def tallied(first: np.ndarray, rest: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort phrases (first: permuted first words, rest: one row per other word) and add up the counters of equal ones."""
    order = np.argsort(first, kind="stable")
    new = np.ones(len(first), bool)
    for exact in (False, True):
        first_, rest_ = first[order], rest[:, order]
        tie = first_[1:] == first_[:-1]
        other = (rest_[:, 1:] != rest_[:, :-1]).any(axis=0)
        new[1:] = ~tie | other
        if exact or not (tie & other).any():
            break
        order = np.lexsort((*rest, first))
    at = np.flatnonzero(new)
    return first_[at], rest_[:, at], np.add.reduceat(n[order], at) if len(at) else n[:0]


def filters(texts: DataFrame, seed: int, length: int, known: np.ndarray, bits: int) -> DataFrame:
    """Counting quotient filters of all phrases of `length` words whose parts, one word shorter, are in the sieve `known`.

    One row per task and quotient: the quotient's `bits`, the remainders of the first words (7 bytes each), the
    other words (8 bytes each), the counters (one byte each) and those counts that need more than a byte."""
    bitmap = texts.sparkSession.sparkContext.broadcast(known)

    def packed(ids: np.ndarray) -> Iterator[pd.DataFrame]:
        part = len(ids) - length + 2
        inside = np.logical_and.reduce([ids[k : k + part] != 0 for k in range(length - 1)])
        inside &= hit(bitmap.value, leading([ids[k : k + part] for k in range(length - 1)]))
        at = np.flatnonzero(inside[1:] & inside[:-1])
        if not len(at):
            return
        words = [ids[at + k] for k in range(length)]
        first, rest, n = tallied(leading(words), np.array(words[1:]), np.ones(len(at), np.int64))
        quotient = (first >> U(64 - bits)).astype(np.int64)
        starts = np.flatnonzero(np.diff(quotient, prepend=-1))
        ends = np.append(starts[1:], len(first))
        low = (first & U((1 << 64 - bits) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7]
        others, small = np.ascontiguousarray(rest.T), np.minimum(n, 255).astype(np.uint8)
        yield pd.DataFrame({
            "quotient": quotient[starts],
            "remainders": [low[a:b].tobytes() for a, b in zip(starts, ends)],
            "others": [others[a:b].tobytes() for a, b in zip(starts, ends)],
            "counters": [small[a:b].tobytes() for a, b in zip(starts, ends)],
            "large": [n[a:b][n[a:b] >= 255].tobytes() for a, b in zip(starts, ends)],
        })

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = WordIds(seed)
        waiting: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                for words in words_of(text):
                    waiting.append(ids.of(words, lang))
                    size += len(words)
                if size > GATHERED:
                    yield from packed(np.concatenate(waiting))
                    waiting, size = [], 0
        if size >= length:
            yield from packed(np.concatenate(waiting))

    return texts.mapInPandas(fill, "quotient long, remainders binary, others binary, counters binary, large binary")


def merged(parts: DataFrame, length: int, bits: int, least: int) -> DataFrame:
    """words (ids) and n of all phrases in the filters `parts` that occur at least `least` times."""
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        low = np.frombuffer(b"".join(group["remainders"]), np.uint8).reshape(-1, 7)
        first = np.zeros((len(low), 8), np.uint8)
        first[:, :7] = low
        first = first.view("<u8").ravel() | U(int(group["quotient"].iloc[0]) << 64 - bits)
        rest = np.frombuffer(b"".join(group["others"]), U).reshape(-1, length - 1).T
        n = np.frombuffer(b"".join(group["counters"]), np.uint8).astype(np.int64)
        n[n == 255] = np.frombuffer(b"".join(group["large"]), np.int64)
        first, rest, n = tallied(first, rest, n)
        often = n >= least
        rest = rest[:, often]
        words = np.vstack([unmixed(first[often]) - folded(list(rest)), rest]).T
        return pd.DataFrame({"words": pd.Series(list(words.view(np.int64)), dtype=object), "n": n[often]})

    return parts.groupBy("quotient").applyInPandas(merge, "words array<long>, n long")


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All words (lang, word, id, n), and the phrases of up to `longest` words that occur `least` times (words, n)."""
    for seed in count():
        words = word_counts(texts, seed)
        # A frequent word must not share its id; otherwise all words are numbered anew.
        if words.groupBy("id").agg(F.count(F.lit(1)).alias("words"), F.max("n").alias("n")).filter((F.col("words") > 1) & (F.col("n") >= least)).isEmpty():
            break
    total = words.agg(F.sum("n")).first()[0] or 0
    bits = min(max(int(total).bit_length() - RUN_BITS, 8), 20)
    found = saved(words.filter(F.col("n") >= least).select(F.array("id").alias("words"), "n"), "phrases-1")
    phrases = found
    for length in range(2, longest + 1):
        parts = filters(texts, seed, length, sieve(found), bits)
        found = saved(merged(parts, length, bits, least), f"phrases-{length}")
        phrases = phrases.unionAll(found)
    return words, phrases


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language: lang, rank (from 1), phrase, a, l, r, n and score.

    Texts are cut into pieces at `.,;:!?` and line ends, pieces into words at spaces and tabs; A-Z is lower-cased. A
    phrase of 2 to `longest` words counts with a >= `least` occurrences. Cut in two, its parts occur l and r times;
    score is 2,000,000 * a / (l + r), rounded down, of the cut where it is lowest (the first of equals). Left out are
    phrases inside a longer one that has at least `covered` percent of their occurrences. n is the number of words of the language.

    NULL languages count as `und`, NULL texts as empty; repeated rows count each. Without frequent phrases, no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").filter("text IS NOT NULL")
    words, phrases = frequent_phrases(texts, longest, least)
    size = F.size("words")
    found = phrases.filter(size > 1)

    def part(name: str, count: str) -> DataFrame:
        return phrases.select(F.col("words").alias(name), F.col("n").alias(count))

    cuts = found.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
    cuts = cuts.join(part("left", "l"), "left").join(part("right", "r"), "right")
    score = F.expr("(2000000BD * CAST(a AS DECIMAL(19, 0))) DIV (CAST(l AS DECIMAL(19, 0)) + CAST(r AS DECIMAL(19, 0)))")
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = found.filter(size > 2).select("n", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    inner = inner.select("n", F.explode(F.transform(F.sequence(F.lit(1), size - F.col("length") + 1), lambda at: F.slice("words", at, F.col("length")))).alias("words"))
    longer = inner.groupBy("words").agg(F.max("n").alias("longer"))
    whole = "CAST({} AS DECIMAL(19, 0)) * {}"
    free = F.expr(f"longer IS NULL OR {whole.format('longer', 100)} < {whole.format('a', covered)}")
    left = scored.join(longer, "words", "left").filter(free).select("words", "a", "cut.l", "cut.r", "cut.score")

    names = words.filter(F.col("n") >= least).select("id", "lang", "word")
    left = left.withColumn("id", F.element_at("words", 1)).join(names.drop("word"), "id").drop("id")
    order = [F.desc("score"), F.desc("a")]
    best = left.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    best = saved(best, "best-phrases")
    spelt = best.select("words", F.posexplode("words").alias("at", "id")).join(names.drop("lang"), "id").groupBy("words").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"),
    )
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = best.join(spelt, "words").join(totals, "lang")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
