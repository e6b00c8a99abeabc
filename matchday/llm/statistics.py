"""Counts that describe the form of a text, shared by the quality rules and the quality classifier."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchday.llm.words import Words, byte_table, occurrences, slices, sums

#: Characters that are rare in prose and common in markup and debris.
SYMBOLS = b"#*$%&|<>"

#: Length in words of the runs that are looked for a second time in a text.
WINDOW = 8

COUNTS = (
    "n_words",  # words between white space
    "word_chars",  # code points in words
    "n_symbols",  # characters of SYMBOLS
    "n_dup_lines",  # lines with a word that equal an earlier line
    "n_repeat_words",  # words in runs of WINDOW words that occur twice or more, the first included
    "n_lines",  # lines with a word
    "n_distinct",  # different words
    "n_echoes",  # words equal to the word before
    "n_upper",  # A-Z
    "n_lower",  # a-z
    "n_digits",  # 0-9
    "n_marks",  # exclamation and question marks
    "n_punctuation",  # full stops, commas, colons, semicolons
)

_SYMBOLS, _UPPER, _LOWER, _DIGITS, _MARKS, _PUNCTUATION = map(
    byte_table,
    (SYMBOLS, bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b"!?", b".,:;"),
)


def _line_counts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and those that equal an earlier line, per text."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.union1d(words.texts[:-1], breaks + 1)
    starts = starts[starts < len(words.data)]
    rows = np.searchsorted(words.texts, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(words.data)), words.texts[rows + 1])
    ends -= (ends > starts) & (words.data[ends - 1] == 10)
    filled = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends, rows = starts[filled], ends[filled], rows[filled]
    _, later = occurrences(rows, words.span_hashes(starts, ends))
    size = len(words.texts) - 1
    return np.bincount(rows, minlength=size), np.bincount(rows[later], minlength=size)


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of each text."""
    words = Words(texts)
    first, hashes = words.ngrams(WINDOW)
    repeated, _ = occurrences(words.rows[first], hashes)
    cover = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(cover, first[repeated], 1)
    np.add.at(cover, first[repeated] + WINDOW, -1)
    _, later = occurrences(words.rows, words.hashes)
    echo = np.zeros(len(words.starts), bool)
    if len(echo):
        echo[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    lines, copies = _line_counts(words)

    def in_text(table: np.ndarray) -> np.ndarray:
        return sums(table[words.data], words.texts)

    return {
        "n_words": words.counts,
        "word_chars": sums(words.inside & ((words.data & 0xC0) != 0x80), words.texts),
        "n_symbols": in_text(_SYMBOLS),
        "n_dup_lines": copies,
        "n_repeat_words": sums(np.cumsum(cover[:-1]) > 0, words.bounds),
        "n_lines": lines,
        "n_distinct": sums(~later, words.bounds),
        "n_echoes": sums(echo, words.bounds),
        "n_upper": in_text(_UPPER),
        "n_lower": in_text(_LOWER),
        "n_digits": in_text(_DIGITS),
        "n_marks": in_text(_MARKS),
        "n_punctuation": in_text(_PUNCTUATION),
    }


def with_text_counts(docs: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The given columns of every document and the COUNTS of its whole text (null: an empty text)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = text_counts(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keys), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)],
                names=[*keys, *COUNTS],
            )

    columns = docs.select(*keys, "text")
    types = dict(columns.dtypes)
    schema = ", ".join([*(f"`{k}` {types[k]}" for k in keys), *(f"{c} bigint" for c in COUNTS)])
    return columns.mapInArrow(count, schema)
