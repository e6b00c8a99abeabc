"""Language identification, also within texts that mix languages.

Learning: letter trigrams of words per language, and the scripts that each
language uses. Labelling: the script of a word narrows its candidate languages,
its trigrams score them, and a Viterbi pass over the words of a text, with a
penalty for each switch, labels spans of one language. A document has the
language that most of its letters are in.

Null texts and texts without a letter are `und`, with score 0. Without any
learned language every text is `und`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.labels import fold
from matchday.llm.words import LARGE_SLICE, mix, slices

UNDETERMINED = "und"

#: Trigrams are counted in so many buckets, which bounds the model whatever the corpus.
BUCKETS = 1 << 16

#: First code points of letter ranges, by script; what lies below the first is Latin.
SCRIPTS = {
    "Greek": 0x370, "Cyrillic": 0x400, "Armenian": 0x530, "Hebrew": 0x590, "Arabic": 0x600, "Syriac": 0x700,
    "Devanagari": 0x900, "Bengali": 0x980, "Gurmukhi": 0xA00, "Gujarati": 0xA80, "Oriya": 0xB00, "Tamil": 0xB80,
    "Telugu": 0xC00, "Kannada": 0xC80, "Malayalam": 0xD00, "Sinhala": 0xD80, "Thai": 0xE00, "Lao": 0xE80,
    "Tibetan": 0xF00, "Myanmar": 0x1000, "Georgian": 0x10A0, "Hangul jamo": 0x1100, "Ethiopic": 0x1200,
    "Khmer": 0x1780, "Latin additions": 0x1E00, "Greek additions": 0x1F00, "Kana": 0x3040, "Han": 0x3400,
    "Hangul": 0xAC00, "Others": 0xD7B0,
}

#: A language is a candidate for a script that at least this share of its words is in.
LEAST_SCRIPT_SHARE = 0.01

#: Taken from the log-likelihood at each change of language.
SWITCH_PENALTY = 12.0


@lru_cache(1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


class LetterWords:
    """Runs of letters of a batch of texts, in lower case."""

    def __init__(self, texts: pa.Array):
        column = pc.utf8_lower(pc.fill_null(texts, ""))
        lengths = pc.utf8_length(column).to_numpy().astype(np.int64)
        #: Where each text begins, in code points, and the end of the last.
        self.texts = np.concatenate(([0], np.cumsum(lengths)))
        points = np.frombuffer("".join(column.to_pylist()).encode("utf-32-le"), np.uint32)
        inside = np.concatenate(([False], _letters()[points], [False]))
        breaks = np.zeros(len(points) + 1, bool)
        breaks[self.texts] = True
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | breaks[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | breaks[1:])) + 1
        self.bounds = np.searchsorted(self.starts, self.texts)
        sizes = self.ends - self.starts
        #: Where each word's letters begin among all letters of words.
        self.first = np.cumsum(sizes) - sizes
        letters = points[inside[1:-1]].astype(np.uint64)
        before, after = np.concatenate(([0], letters[:-1])), np.concatenate((letters[1:], [0]))
        if len(letters):
            before[self.first] = 0
            after[self.first + sizes - 1] = 0
        packed = before.astype(np.uint64) << np.uint64(42) | letters << np.uint64(21) | after.astype(np.uint64)
        #: Bucket of the trigram around each letter, with nothing beyond the word's ends.
        self.buckets = (mix(packed) >> np.uint64(48)).astype(np.int64)
        self.scripts = np.searchsorted(list(SCRIPTS.values()), points[self.starts], "right")


def _count_letters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram buckets, and words by script after them, counted per language over a partition."""
    counts: dict[str, np.ndarray] = {}
    for batch in slices(batches, LARGE_SLICE):
        names = batch.column("lang").dictionary_encode()
        for code, name in enumerate(names.dictionary.to_pylist()):
            words = LetterWords(batch.column("text").filter(pc.equal(names.indices, code)))
            found = np.bincount(np.concatenate([words.buckets, BUCKETS + words.scripts]), minlength=BUCKETS + len(SCRIPTS) + 1)
            counts[name] = counts.get(name, 0) + found
    for name, found in counts.items():
        cells = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(cells), pa.string()), pa.array(cells), pa.array(found[cells].astype(np.int64))],
            names=["lang", "cell", "n"],
        )


@dataclass
class LanguageModel:
    """Log-probabilities of trigram buckets, and the scripts in use, by language."""

    names: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: LetterWords) -> np.ndarray:
        """Log-likelihood of each word in each language; languages that don't use its script are far below."""
        scores = np.empty((len(words.starts), len(self.names)), np.float32)
        for at, table in enumerate(self.trigrams):
            scores[:, at] = np.add.reduceat(table[words.buckets], words.first)
        narrowed = self.scripts[:, words.scripts].T
        return np.where(narrowed | ~narrowed.any(1, keepdims=True), scores, scores - np.float32(1e4))


def learn_languages(docs: DataFrame) -> LanguageModel | None:
    """Count the letters of all documents whose `lang` is known."""
    cells = (
        docs.select("lang", "text")
        .filter("lang IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(_count_letters, "lang string, cell bigint, n bigint")
        .groupBy("lang", "cell")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # at most BUCKETS rows a language
    )
    names = sorted(cells.lang.unique())
    if not names:
        return None
    counts = np.zeros((len(names), BUCKETS + len(SCRIPTS) + 1))
    counts[np.searchsorted(names, cells.lang.to_numpy(str)), cells.cell] = cells.n
    trigrams, scripts = counts[:, :BUCKETS] + 0.5, counts[:, BUCKETS:]
    logs = np.log(trigrams / trigrams.sum(1, keepdims=True)).astype(np.float32)
    return LanguageModel(names, logs, scripts >= LEAST_SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1))


def best_path(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """State of each word on the best path of its text (Viterbi), for all texts side by side.

    `scores` has a row for each word, `bounds` the first word of each text.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))  # texts that are longer than each step
    stays, origins = np.ones(scores.shape, bool), np.zeros(len(scores), np.int32)
    value = np.zeros((len(starts), scores.shape[1]), np.float32)
    for step, n in enumerate(running):
        at, now = starts[:n] + step, value[:n]
        if step:
            best = now.argmax(1)
            change = now[np.arange(n), best] - penalty
            stays[at] = now >= change[:, None]
            origins[at] = best
            now = np.maximum(now, change[:, None])
        now = now + scores[at]
        value[:n] = now - now.max(1, keepdims=True)  # only differences count; keeps long texts exact
    path = np.zeros(len(scores), np.int32)
    state = value.argmax(1)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        at, now = starts[:n] + step, state[:n]
        path[at] = now
        state[:n] = np.where(stays[at, now], now, origins[at])
    return path


_SPANS = "array<struct<start: bigint, end: bigint, lang: string>>"


def label_languages(docs: DataFrame, model: LanguageModel | None, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """doc_id, lang_pred, score (share of letters) and language `spans` (code points, end exclusive) of every document."""

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*(model.names if model else []), UNDETERMINED], object)
        for batch in slices(batches, LARGE_SLICE):
            words = LetterWords(batch.column("text"))
            size = batch.num_rows
            if not len(words.starts) or not model:
                states, rows = np.zeros(0, np.int64), np.zeros(0, np.int64)
            else:
                states = best_path(model.word_scores(words), words.bounds, penalty)
                rows = np.repeat(np.arange(size), np.diff(words.bounds))
            letters = (words.ends - words.starts)[: len(states)]
            shares = np.bincount(rows * len(names) + states, letters, size * len(names)).reshape(size, -1)
            total = shares.sum(1)
            best = np.where(total > 0, shares.argmax(1), len(names) - 1)
            change = np.ones(len(states), bool)
            change[1:] = (states[1:] != states[:-1]) | (rows[1:] != rows[:-1])
            first = np.flatnonzero(change)
            last = np.append(first[1:], len(states))[: len(first)] - 1
            offsets = np.searchsorted(rows[first], np.arange(size + 1)).astype(np.int32)
            origin = words.texts[rows[first]]
            spans = pa.StructArray.from_arrays(
                [
                    pa.array(words.starts[first] - origin),
                    pa.array(words.ends[last] - origin),
                    pa.array(names[states[first]], pa.string()),
                ],
                names=["start", "end", "lang"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(names[best], pa.string()),
                    pa.array(shares.max(1) / np.maximum(total, 1)),
                    pa.ListArray.from_arrays(pa.array(offsets), spans),
                ],
                names=["doc_id", "lang_pred", "score", "spans"],
            )

    columns = docs.select("doc_id", "text")
    doc_type = dict(columns.dtypes)["doc_id"]
    return columns.mapInArrow(label, f"doc_id {doc_type}, lang_pred string, score double, spans {_SPANS}")


def identify_languages(docs: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Learn from the documents outside fold `held_out`, then label all."""
    model = learn_languages(docs.filter(fold("doc_id", folds) != held_out))
    return label_languages(docs, model).withColumn("held_out", fold("doc_id", folds) == held_out)
