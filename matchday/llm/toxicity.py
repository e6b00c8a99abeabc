"""Toxic passages: maximum-scoring segments over token log-odds.

Learning: in how many toxic and how many other documents each word and word
beginning occurs, with a Dirichlet prior, gives log-odds for toxicity. Scoring:
each word has the log-odds of its best-known form less a charge, so that plain
prose runs downhill, and one linear scan finds every segment that no extension
or cut improves (Ruzzo-Tompa). Extreme-value statistics (Karlin-Altschul) say
how rarely clean text of that length would hold such a segment; a document's
evidence is the sum over its different significant passages, turned into a probability by
a logistic curve over the labelled documents.

Null, empty and wordless texts have no passages and the lowest evidence. With
no toxic or no clean label nothing is learned and all scores are equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.labels import clean_labels, fit_logistic, fold, probability
from matchday.llm.words import NON_WORD, HashTable, Words, mix, occurrences, slices

#: Labelled documents of each class that the log-odds are learned from, at most.
MOST_LABELLED = 10_000

#: Lengths in bytes of the word beginnings that count beside whole words, for inflected forms.
BEGINNINGS = (4, 5, 6)

#: Documents that the Dirichlet prior weighs as much as; it holds both classes in their overall shares.
PRIOR = 4.0

#: Taken from each word's log-odds, so that words without evidence score below zero.
CHARGE = 1.0

#: Log-odds from which a word form counts as evidence.
LEAST_ODDS = 1.5


def _words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), NON_WORD)


def _forms(words: Words) -> list[np.ndarray]:
    """Keys of each word: the whole word, then its beginnings (a shorter word has itself)."""
    cuts = [words.ends, *(np.minimum(words.starts + n, words.ends) for n in BEGINNINGS)]
    return [mix(words.span_hashes(words.starts, cut) + np.uint64(level)) for level, cut in enumerate(cuts)]


def _count_forms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other documents of each word form, a slice of documents at a time."""
    for batch in slices(batches):
        words = _words(batch.column("text"))
        label = batch.column("label").to_numpy()
        rows, keys = np.tile(words.rows, 1 + len(BEGINNINGS)), np.concatenate(_forms(words))
        _, later = occurrences(rows, keys)
        keys, place = np.unique(keys[~later], return_inverse=True)
        toxic = np.bincount(place, label[rows[~later]], len(keys)).astype(np.int64)
        every = np.bincount(place, minlength=len(keys))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(toxic), pa.array(every - toxic)], names=["form", "toxic", "clean"]
        )


@dataclass
class ToxicWords:
    """Log-odds of word forms and the extreme-value constants of clean text."""

    keys: np.ndarray
    scores: np.ndarray
    decay: float
    rate: float

    def surprise(self, score: np.ndarray, n_words: int) -> np.ndarray:
        """Minus the log of the number of such segments expected in clean text of that length."""
        return self.decay * score - np.log(self.rate * n_words)


def _extreme_values(scores: np.ndarray, chances: np.ndarray) -> tuple[float, float]:
    """Decay and rate of segment scores where each word has a positive score with the given chance."""
    low, high = 0.0, 50.0
    for _ in range(60):
        decay = (low + high) / 2
        mean = (chances * np.exp(decay * scores)).sum() + (1 - chances.sum()) * np.exp(-decay * CHARGE)
        low, high = (decay, high) if mean < 1 else (low, decay)
    order = np.argsort(-scores)
    rate = (np.cumsum(chances[order]) * np.exp(low * scores[order])).max()
    return low, float(rate)


def learn_toxic_words(docs: DataFrame, known: DataFrame, most_labelled: int = MOST_LABELLED) -> ToxicWords | None:
    """Learn from at most `most_labelled` documents of each label (rows of `known`: doc_id, label)."""
    picked = [known.filter(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled) for k in (0, 1)]
    # broadcast: two numbers for each of 2 * most_labelled documents at most
    sample = F.broadcast(picked[0].unionByName(picked[1]))
    forms = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .select("text", "label")
        .mapInArrow(_count_forms, "form bigint, toxic bigint, clean bigint")
        .groupBy("form")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    sizes = {r.label: r["count"] for r in picked[0].unionByName(picked[1]).groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    prior = {k: PRIOR * n / sum(sizes.values()) for k, n in sizes.items()}
    odds = F.log((F.col("toxic") + prior[1]) / (sizes[1] + prior[1])) - F.log(
        (F.col("clean") + prior[0]) / (sizes[0] + prior[0])
    )
    # every form kept occurs in several toxic documents of the sample, which bounds their number
    found = forms.withColumn("odds", odds).filter(F.col("odds") >= LEAST_ODDS).toPandas().sort_values("form")
    scores = found.odds.to_numpy(float) - CHARGE
    words_each = 100  # different words of a short document
    chances = (found.clean.to_numpy(float) + 0.1) / (sizes[0] * words_each) / (1 + len(BEGINNINGS))
    decay, rate = _extreme_values(scores, chances) if len(found) else (1.0, 1.0)
    return ToxicWords(found.form.to_numpy(np.int64).view(np.uint64), scores, decay, rate)


def best_segments(places: list[int], scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a row of words, in one scan.

    Words at `places` (ascending) have the given positive scores, every other
    word has -CHARGE. Returns first word, last word and score of each segment.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, earlier one that starts lower
    total, before = 0.0, 0
    for place, score in zip(places, scores, strict=True):
        total -= CHARGE * (place - before)
        first, last, low, high = place, place, total, total + score
        total, before = high, place + 1
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                break
            first, low = found[at][0], found[at][2]
            del found[at:]
            at = len(found) - 1
        found.append((first, last, low, high, at))
    return [(first, last, high - low) for first, last, low, high, _ in found]


_PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def find_toxic_passages(docs: DataFrame, model: ToxicWords | None) -> DataFrame:
    """doc_id, `evidence` and the significant `passages` (code points, end exclusive) of every document."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = HashTable(model.keys, model.scores) if model else None
        for batch in slices(batches):
            words = _words(batch.column("text"))
            best = np.zeros(len(words.starts))
            for keys in _forms(words) if table else []:
                at, value = table.find(keys)
                best[at] = np.maximum(best[at], value)
            echo = (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
            best[1:][echo] = 0  # a word said over and over is evidence once
            hits = np.flatnonzero(best)
            evidence, passages = np.full(batch.num_rows, -50.0), [[] for _ in range(batch.num_rows)]
            points = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
            for row in np.unique(words.rows[hits]):
                low, high, start = words.bounds[row], words.bounds[row + 1], points[words.texts[row]]
                own = hits[np.searchsorted(hits, low) : np.searchsorted(hits, high)]
                segments = best_segments((own - low).tolist(), best[own].tolist())
                surprise = model.surprise(np.array([s[2] for s in segments]), high - low)
                ends = np.array([s[:2] for s in segments]) + low
                _, different = np.unique(words.span_hashes(words.starts[ends[:, 0]], words.ends[ends[:, 1]]), return_index=True)
                significant = different[surprise[different] > 0]
                evidence[row] = surprise[significant].sum() if len(significant) else surprise.max()
                passages[row] = [
                    {
                        "start": int(points[words.starts[low + first]] - start),
                        "end": int(points[words.ends[low + last]] - start),
                        "score": float(worth),
                    }
                    for (first, last, _), worth in zip(segments, surprise, strict=True)
                    if worth > 0
                ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(evidence), pa.array(passages, _PASSAGES)],
                names=["doc_id", "evidence", "passages"],
            )

    columns = docs.select("doc_id", "text")
    doc_type = dict(columns.dtypes)["doc_id"]
    spans = "array<struct<start: bigint, end: bigint, score: double>>"
    return columns.mapInArrow(search, f"doc_id {doc_type}, evidence double, passages {spans}")


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    folds: int = 5,
    threshold: float = 0.5,
    most_labelled: int = MOST_LABELLED,
) -> DataFrame:
    """doc_id, held_out, score, predicted and the toxic passages of every document.

    Documents of fold 0 are held out: their labels are not learned from.
    """
    # checkpoint: labels are used three times
    known = clean_labels(labels, label).filter(fold("doc_id", folds) != 0).checkpoint()
    model = learn_toxic_words(docs, known, most_labelled)
    # checkpoint: the curve is fitted on the same evidence that is scored
    found = find_toxic_passages(docs, model).checkpoint()
    fitted = fit_logistic(found.select("doc_id", F.col("evidence").alias("value")).join(known, "doc_id"))
    return found.select(
        "doc_id",
        (fold("doc_id", folds) == 0).alias("held_out"),
        probability(F.col("evidence"), fitted).alias("score"),
        "passages",
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
