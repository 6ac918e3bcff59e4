"""Find toxic passages as maximum-scoring segments of word log-odds.

Labelled documents give every word a log-odds score between toxic and clean text, with a Dirichlet prior that
follows the word's overall frequency, and pulled towards zero by its own uncertainty. Words of clean text sum
to a falling score, so toxic passages stand out as segments with a rising one; one linear scan finds all of
them. How high the best segment of a clean text of some length climbs by chance follows an extreme-value law,
which turns scores into evidence that is comparable between short and long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimscope.llm.decontaminate import words_of
from claimscope.llm.shingles import WordHashes
from claimscope.llm.tables import saved

#: Words share this many score cells, which bounds the model at any vocabulary.
CELLS = 1 << 18
#: Weight of the prior, in words; a word counts once a document.
PRIOR = 10_000.0
#: A word's score counts as far as it is this many standard errors from zero.
ERRORS = 1.5
#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 50_000
#: Every word costs this much, which keeps passages apart.
DRIFT = 0.4
#: Evidence of a passage that one clean text in twenty holds by chance.
SIGNIFICANT = 3.0
EULER = 0.5772156649


@dataclass
class Model:
    """Score per cell; scale and level of the extreme-value law; slope and offset from evidence to probability."""

    scores: np.ndarray
    scale: float = 1.0
    level: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Minus the log of how many segments this good a clean text of so many words holds by chance."""
        return self.scale * best - self.level - np.log(np.maximum(words, 1))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30)))


def word_scores(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Shrunken log-odds of every cell, from its word counts in toxic and clean text."""
    total = toxic + clean
    prior = PRIOR * (total + 1) / (total.sum() + len(total)) + 0.01
    a, b = toxic + prior, clean + prior
    odds = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    error = ERRORS * np.sqrt(1 / a + 1 / b)
    return np.sign(odds) * np.maximum(np.abs(odds) - error, 0) - DRIFT


def chance_scale(scores: np.ndarray, clean: np.ndarray) -> float:
    """The positive root of mean(exp(root * score)) = 1 over clean words."""
    share = (clean + 1e-3) / (clean + 1e-3).sum()
    low, high = 1e-3, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(np.minimum(middle * scores, 700))).sum() < 1 else (low, middle)
    return low


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments: (first word, word after the last, score), in text order.

    The scan keeps candidate segments with the running sum before and after each, and a link to the nearest
    earlier one that starts lower. A new one is joined to its nearest lower start, as long as that one also ends
    lower. Where none starts lower, the earlier ones are final."""
    sums = np.concatenate(([0.0], np.cumsum(scores)))
    rising = scores > 0
    edge = np.flatnonzero(np.diff(np.concatenate(([False], rising, [False]))))
    final: list[tuple[int, int, float, float, int]] = []
    found: list[tuple[int, int, float, float, int]] = []
    for start, stop in zip(edge[::2].tolist(), edge[1::2].tolist()):
        low, high = float(sums[start]), float(sums[stop])
        at = len(found) - 1
        while at >= 0:
            first, _, least, most, link = found[at]
            if least < low:
                if most >= high:
                    break
                start, low = first, least
                del found[at:]
            at = link
        if at < 0:
            final += found
            found.clear()
        found.append((start, stop, low, high, at))
    return [(start, stop, high - low) for start, stop, low, high, _ in final + found]


class Reader(dict):
    """Word -> its cell's score; forgets all when it is full."""

    def __init__(self, scores: np.ndarray):
        super().__init__()
        self.scores, self.hashes = scores, WordHashes(1)

    def __missing__(self, word: bytes) -> float:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = float(self.scores[self.hashes.one(word) % CELLS])
        return value

    def read(self, text: str | None) -> np.ndarray:
        words = words_of(text)
        return np.fromiter(map(self.__getitem__, words), np.float64, len(words))


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """Learn from `docs` whose doc_id has a label in `labels` (doc_id, toxic 0 or 1).

    At most `training_rows` labelled ids are used, chosen by hash. Ids with both labels or none are left out.
    Each half of the training texts is scored with words counted in the other half, so that evidence is
    calibrated on texts that the scores have not seen.
    """
    known = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most"))
    known = known.filter("toxic = most").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    known = known.select(F.col("doc_id").alias("labelled"), "toxic", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half"))
    training = docs.join(F.broadcast(known), F.col("doc_id") == F.col("labelled")).select("text", "toxic", "half")
    training = saved(training, "training")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        cells = np.zeros((4, CELLS), np.int64)
        for batch in batches:
            for text, toxic, half in zip(batch["text"], batch["toxic"], batch["half"]):
                words = words_of(text)
                at = np.fromiter(map(hashes.one, set(words)), np.uint64) % np.uint64(CELLS)
                np.add.at(cells[2 * half + toxic], at.astype(np.int64), 1)
        group, cell = np.nonzero(cells)
        yield pd.DataFrame({"part": group, "cell": cell, "n": cells[group, cell]})

    counts = np.zeros((2, 2, CELLS))
    summed = training.mapInPandas(count, "part int, cell int, n long").groupBy("part", "cell").agg(F.sum("n").alias("n"))
    # Up to a million rows: as Arrow columns they take some megabytes, as Python rows some hundred.
    part, cell, n = (column.to_numpy() for column in summed.toArrow().columns)
    counts.reshape(4, CELLS)[part, cell] = n

    model = Model(word_scores(counts[:, 1].sum(0), counts[:, 0].sum(0)))
    model.scale = chance_scale(model.scores, counts[:, 0].sum(0))
    halves = docs.sparkSession.sparkContext.broadcast([word_scores(*counts[1 - h, ::-1]).astype(np.float32) for h in (0, 1)])
    scale = model.scale

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        readers = [Reader(s) for s in halves.value]
        for batch in batches:
            rows = []
            for text, toxic, half in zip(batch["text"], batch["toxic"], batch["half"]):
                scores = readers[half].read(text)
                best = max((s for _, _, s in segments(scores)), default=0.0)
                rows.append((toxic, round(scale * best - np.log(max(len(scores), 1)), 1)))
            yield pd.DataFrame(rows, columns=["toxic", "height"])

    heights = training.mapInPandas(score, "toxic int, height double").groupBy("toxic", "height").count().toPandas()
    clean = heights[heights["toxic"] == 0]
    if len(clean):
        model.level = float(np.average(clean["height"], weights=clean["count"])) - EULER
    if heights["toxic"].nunique() == 2:
        model.slope, model.offset = logistic(heights["height"].to_numpy() - model.level, heights["toxic"].to_numpy(), heights["count"].to_numpy())
    else:
        model.slope, model.offset = 0.0, 5.0 if len(heights) and heights["toxic"].iloc[0] else -5.0
    return model


def logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the most likely logistic curve, with a weak pull of the slope to zero."""
    x = np.clip(x, -30, 30)
    at = np.zeros(2)
    design = np.column_stack([x, np.ones(len(x))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        slope = design.T @ (n * (y - p)) - np.array([0.1, 0.01]) * at
        bend = (design * (n * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ design + np.diag([0.1, 0.01])
        step = np.linalg.solve(bend, slope)
        at = at + step * min(1.0, 2 / max(np.abs(step).max(), 1e-12))
    return float(max(at[0], 0.0)), float(at[1])


def best_evidence(model: Model, scores: np.ndarray) -> tuple[list[dict], float]:
    """The significant passages of a text with these word scores, and the probability that it is toxic."""
    found = segments(scores)
    evidence = model.evidence(np.array([s for _, _, s in found] or [0.0]), np.array(len(scores)))
    passages = [{"start": a, "stop": b, "evidence": float(e)} for (a, b, _), e in zip(found, evidence) if e > SIGNIFICANT]
    return passages, float(model.probability(evidence.max()))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score (probability that the text is toxic) and passages: first word, the word after the last, and
    evidence of every segment that a clean text of this length would hold less than once in twenty times.

    NULL and empty texts have no words and no passage, and the score of a text without evidence."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        reader = Reader(model.scores)
        for batch in batches:
            found = [best_evidence(model, reader.read(text)) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [p for _, p in found], "passages": [x for x, _ in found]})

    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id {id_type}, score double, passages array<struct<start:int,stop:int,evidence:double>>")


def without_toxic(docs: DataFrame, model: Model, limit: float = 0.5) -> DataFrame:
    """`docs` whose score is below `limit`, with all their columns. Empty texts and NULL have no passage and stay
    unless a text without evidence already scores that high."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(shared.value.scores)
        for text in texts:
            yield pd.Series([best_evidence(shared.value, reader.read(t))[1] for t in text], dtype=float)

    return docs.filter(probability("text") < limit)


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, by checksum, kept for measuring and never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
