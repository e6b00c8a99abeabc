"""Test items that leaked into training documents, found by containment of their word shingles.

A short item inside a long document has almost no Jaccard similarity with it,
so the search asks for containment instead. Items are partitioned by size: an
item of s shingles keeps its k smallest hashes (a bottom-k MinHash signature)
with k = s - ceil(threshold * s) + 1. A document that holds enough of the item
must hold one of any k of its shingles, so every leak has a signature hit
however long the document is, and the hits of such documents are then compared
shingle by shingle, as text.

Words are compared without regard to A-Z case. Items shorter than a shingle
are one shingle of all their words; items and documents without words match
nothing. Items with equal texts are reported each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.words import Words, occurrences, slices

SHINGLE_WORDS = 5

#: Share of an item's shingles that a document holds if the item has leaked into it.
LEAST_CONTAINMENT = 0.8

#: The filters that go to all tasks have 2^FILTER_BITS places, whatever the number of items.
FILTER_BITS = 22


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the different shingles of each text."""
    first, hashes = words.ngrams(size)
    _, later = occurrences(words.rows[first], hashes)
    return first[~later], hashes[~later]


def _texts(words: Words, first: np.ndarray, size: int) -> pa.Array:
    """The words of each shingle, joined by blanks."""
    data = words.data.tobytes()
    bounds = zip(words.starts[first].tolist(), words.ends[first + size - 1].tolist(), strict=True)
    return pa.array([b" ".join(data[a:b].split()) for a, b in bounds], pa.binary()).cast(pa.string())


def item_shingles(items: DataFrame, shingle_words: int, containment: float) -> DataFrame:
    """item_id, shingle, its number of words, place in the filters, whether it is in the signature, and the item's size."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"), lower=True)
            for size in range(1, shingle_words + 1):
                first, hashes = _shingles(words, size)
                rows = words.rows[first]
                whole = words.counts[rows] >= size if size == shingle_words else words.counts[rows] == size
                first, hashes, rows = first[whole], hashes[whole], rows[whole]
                order = np.lexsort((hashes, rows))  # the hash of a shingle is its MinHash value
                first, hashes, rows = first[order], hashes[order], rows[order]
                n = np.bincount(rows, minlength=batch.num_rows)
                rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
                signature = rank <= n[rows] - np.ceil(containment * n[rows] - 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("item_id").take(pa.array(rows)),
                        _texts(words, first, size),
                        pa.array(np.full(len(first), size)),
                        pa.array((hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)),
                        pa.array(signature),
                        pa.array(n[rows]),
                    ],
                    names=["item_id", "shingle", "words", "place", "signature", "size"],
                )

    columns = items.select("item_id", "text")
    kind = dict(columns.dtypes)["item_id"]
    schema = f"item_id {kind}, shingle string, words bigint, place bigint, signature boolean, size bigint"
    return columns.mapInArrow(cut, schema)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = LEAST_CONTAINMENT,
) -> DataFrame:
    """doc_id, item_id, shared and all shingles of the item, for every document that contains an item."""
    # checkpoint: the filters and the comparison start from the same shingles
    wanted = item_shingles(items, shingle_words, containment).checkpoint()
    # at most 2^FILTER_BITS places for each length in words
    places = wanted.groupBy("words", "place").agg(F.max("signature").alias("signature")).toPandas()
    filters = {}
    for size, found in places.groupby("words"):
        every, signed = np.zeros((2, 1 << FILTER_BITS), bool)
        every[found.place], signed[found.place[found.signature]] = True, True
        filters[int(size)] = np.packbits(every), np.packbits(signed)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {size: [np.unpackbits(t).view(bool) for t in packed] for size, packed in filters.items()}
        for batch in slices(batches):
            words = Words(batch.column("text"), lower=True)
            for size, (every, signed) in tables.items():
                first, hashes = words.ngrams(size)
                place = hashes >> np.uint64(64 - FILTER_BITS)
                hit = np.flatnonzero(every[place])
                first, hashes, place = first[hit], hashes[hit], place[hit]
                rows = words.rows[first]
                suspects = np.zeros(batch.num_rows, bool)
                suspects[rows[signed[place]]] = True
                _, later = occurrences(rows, hashes)
                first = first[suspects[rows] & ~later]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(words.rows[first])), _texts(words, first, size)],
                    names=["doc_id", "shingle"],
                )

    columns = docs.select("doc_id", "text")
    held = columns.mapInArrow(search, f"doc_id {dict(columns.dtypes)['doc_id']}, shingle string")
    return (
        held.join(wanted.select("item_id", "shingle", "size"), "shingle")
        .groupBy("doc_id", "item_id", "size")
        .agg(F.countDistinct("shingle").alias("shared"))
        .filter(F.col("shared") >= F.ceil(F.lit(containment) * F.col("size") - 1e-9))
        .select("doc_id", "item_id", "shared", "size", (F.col("shared") / F.col("size")).alias("containment"))
    )
