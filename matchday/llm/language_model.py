"""Bigram language model by deleted interpolation, learned from and applied to whole corpora.

The probability of a token is a mixture of its share after the token before,
its share among all tokens, and an equal share for every known word and one
unknown. The mixture's weights depend on how often the token before was seen;
expectation-maximisation learns them on counts from which each document's own
are deleted, so that every training document is held out once.

Counts are exact and too many for one machine. Documents are dealt into
blocks; each block sends its different words and pairs, as sorted hashes, to
the tasks that own their range, and gets the corpus counts back in the same
order. Per block and owner that is one row, so common words are no hot keys.

Tokens are words between white space, A-Z in lower case, and one end for each
document. Null and empty texts are a single end. Without training documents
the counts are zero and every token has the unknown word's share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.words import Words, mix, slices

#: Text of a block, in bytes. A task holds a block's tokens in memory.
BLOCK_BYTES = 12 << 20

#: Hash of the end of a document, which is also what stands before the next one's first word.
END = np.uint64(0x5851F42D4C957F2D)

#: Hashes are cut to so many bits; the last tells words from pairs.
GRAM_BITS = 56

#: Shares are counted in steps of a quarter of a power of two for learning the weights.
STEPS, LOWEST = 4, 160


def pack(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs, sorted by significance."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8, offset=1).reshape(packed[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : packed[0]] = planes.T
    return values.reshape(-1).view("<u8").astype(np.uint64)


@dataclass
class Block:
    """The tokens of a block's documents in a row, as words and as pairs with the token before."""

    words: np.ndarray
    pairs: np.ndarray
    sizes: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> Block:
        tokens, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in slices(table.to_batches()):
            words = Words(batch.column("text"), lower=True)
            sizes.append(words.counts + 1)
            ends = np.cumsum(sizes[-1])
            found, inner = np.full(ends[-1], END), np.ones(ends[-1], bool)
            inner[ends - 1] = False
            found[inner] = words.hashes
            tokens.append(found)
        hashes = np.concatenate(tokens)
        before = np.concatenate(([END], hashes[:-1]))[: len(hashes)]
        pairs = mix(before * np.uint64(0x9E3779B97F4A7C15) + hashes)
        cut, word = np.uint64(64 - GRAM_BITS), np.uint64(1)
        return cls((hashes >> cut) | word, (pairs >> cut) & ~word, np.concatenate(sizes))

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """The different words and pairs in order, and where each token's word and then each pair is among them."""
        return np.unique(np.concatenate([self.words, self.pairs]), return_inverse=True)

    def own(self, grams: np.ndarray) -> np.ndarray:
        """How often each token's word or pair occurs in its own document."""
        rows = np.repeat(np.arange(len(self.sizes), dtype=np.uint64), self.sizes)
        _, place, n = np.unique(mix(grams + (rows << np.uint64(GRAM_BITS))) + rows, return_inverse=True, return_counts=True)
        return n[place]


def _owner_bounds(grams: np.ndarray, owners: int) -> np.ndarray:
    """Where each owner's range begins among sorted grams."""
    edges = np.array([(k << GRAM_BITS) // owners for k in range(1, owners)], np.uint64)
    return np.concatenate(([0], np.searchsorted(grams, edges), [len(grams)]))


def corpus_counts(dealt: DataFrame, blocks: int) -> DataFrame:
    """For every block and owner, the corpus counts of the block's grams in the owner's range, in order.

    `dealt` has columns block, doc_id, text and learned. Also gives the number
    of training tokens in the corpus and of different ones in the range.
    """

    def ask(table: pa.Table) -> pa.Table:
        block = Block.read(table)
        grams, place = block.grams()
        learned = np.repeat(table.column("learned").to_numpy(), block.sizes)
        counts = np.bincount(place[np.tile(learned, 2)], minlength=len(grams))
        bounds = _owner_bounds(grams, blocks)
        parts = [slice(a, b) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.table(
            {
                "block": pa.array([table.column("block")[0].as_py()] * blocks, pa.int64()),
                "owner": pa.array(range(blocks), pa.int64()),
                "first": pa.array([int(grams[p][0]) if p.stop > p.start else 0 for p in parts], pa.int64()),
                "gaps": pa.array([pack(np.diff(grams[p], prepend=grams[p][:1])) for p in parts], pa.binary()),
                "counts": pa.array([pack(counts[p]) for p in parts], pa.binary()),
                "tokens": pa.array([int(learned.sum())] * blocks, pa.int64()),
            }
        )

    def answer(table: pa.Table) -> pa.Table:
        firsts, gaps = table.column("first").to_pylist(), table.column("gaps")
        asked = [np.cumsum(unpack(g.as_py())) + np.uint64(first) for first, g in zip(firsts, gaps, strict=True)]
        grams, place = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.concatenate([unpack(c.as_py()) for c in table.column("counts")])
        totals = np.bincount(place, counts, len(grams)).astype(np.int64)
        known = int(((grams & np.uint64(1)).astype(bool) & (totals > 0)).sum())
        bounds = np.cumsum([len(a) for a in asked])[:-1]
        rows = table.num_rows
        return pa.table(
            {
                "block": table.column("block"),
                "owner": table.column("owner"),
                "totals": pa.array([pack(t) for t in np.split(totals[place], bounds)], pa.binary()),
                "tokens": pa.array([sum(table.column("tokens").to_pylist())] * rows, pa.int64()),
                "known": pa.array([known] * rows, pa.int64()),
            }
        )

    asked = dealt.groupBy("block").applyInArrow(
        ask, "block bigint, owner bigint, first bigint, gaps binary, counts binary, tokens bigint"
    )
    return asked.groupBy("owner").applyInArrow(
        answer, "block bigint, owner bigint, totals binary, tokens bigint, known bigint"
    )


def _steps(share: np.ndarray) -> np.ndarray:
    """Shares on the scale that weights are learned on; LOWEST - 1 stands for zero."""
    with np.errstate(divide="ignore"):
        return np.clip(np.round(-STEPS * np.log2(share)), 0, LOWEST - 1).astype(np.int64)


def bucket(seen: np.ndarray) -> np.ndarray:
    """Which weights belong to a context that was seen so many times: one set for each doubling."""
    return np.ceil(np.log2(np.asarray(seen, float) + 1)).astype(np.int64)


def learn_weights(cells: np.ndarray, n: np.ndarray, unknown: float, rounds: int = 100) -> np.ndarray:
    """Weights of pair share, word share and equal share for each bucket, by expectation-maximisation.

    `n` tokens have each cell, which is (bucket * LOWEST + pair step) * LOWEST + word step.
    """
    rest, word = np.divmod(cells, LOWEST)
    group, pair = np.divmod(rest, LOWEST)
    shares = np.stack([2.0 ** (-pair / STEPS), 2.0 ** (-word / STEPS), np.full(len(cells), unknown)], 1)
    shares[:, :2][np.stack([pair, word], 1) == LOWEST - 1] = 0
    weights = np.full((64, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5  # a context never seen has no pairs
    for _ in range(rounds):
        parts = weights[group] * shares
        parts *= (n / parts.sum(1))[:, None]
        sums = np.stack([np.bincount(group, p, 64) for p in parts.T], 1) + 1e-3 * weights
        weights = sums / sums.sum(1, keepdims=True)
    return weights


_COUNTED = (
    "doc_id {}, learned boolean, n_tokens bigint, n_known bigint, base_score double, packed binary, "
    "train_tokens bigint, train_words bigint, train_docs bigint, cells array<bigint>, cell_counts array<bigint>"
)


def count_tokens(docs: DataFrame) -> DataFrame:
    """Every document with the corpus counts of its words and pairs; `docs` has doc_id, text and learned.

    Documents are learned from unless `learned` is false; those without a doc_id are dealt by their text.

    Each block adds a row with `cells`, which sums up its training documents for `learn_weights`.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    learned = F.coalesce("learned", F.lit(True)).alias("learned")
    dealt = docs.select(F.pmod(key, F.lit(blocks)).cast("bigint").alias("block"), "doc_id", "text", learned)

    def count(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("owner")
        block = Block.read(table)
        _, place = block.grams()
        totals = np.concatenate([unpack(t.as_py()) for t in answers.column("totals")]).astype(np.int64)[place]
        word, pair = np.split(totals, 2)
        tokens, known = answers.column("tokens")[0].as_py(), sum(answers.column("known").to_pylist())
        ends = np.cumsum(block.sizes)
        starts = ends - block.sizes
        train_docs = int(word[ends[0] - 1])
        learned = table.column("learned").to_numpy()

        rows = np.repeat(learned, block.sizes)
        own_word, own_pair = block.own(block.words), block.own(block.pairs)
        other_word, other_pair = (word - own_word)[rows], (pair - own_pair)[rows]
        context = np.concatenate(([0], (word - own_word)[:-1]))
        context[starts] = train_docs - 1
        context = context[rows]
        cells = (bucket(context) * LOWEST + _steps(other_pair / np.maximum(context, 1))) * LOWEST
        cells, n = np.unique(cells + _steps(other_word / max(tokens, 1)), return_counts=True)

        base = np.add.reduceat(np.log10((word + 1) / (tokens + known + 1)), starts)
        press = zstandard.ZstdCompressor(level=1).compress
        packed = [press(pack(word[a:b]) + pack(pair[a:b])) for a, b in zip(starts, ends, strict=True)]
        size = table.num_rows
        return pa.table(
            {
                "doc_id": pa.concat_arrays([*table.column("doc_id").chunks, pa.nulls(1, table.schema.field("doc_id").type)]),
                "learned": pa.array([*learned.tolist(), None], pa.bool_()),
                "n_tokens": pa.array([*block.sizes.tolist(), None], pa.int64()),
                "n_known": pa.array([*np.add.reduceat((word > 0).astype(np.int64), starts).tolist(), None], pa.int64()),
                "base_score": pa.array([*base.tolist(), None], pa.float64()),
                "packed": pa.array([*packed, None], pa.binary()),
                "train_tokens": pa.array([tokens] * (size + 1), pa.int64()),
                "train_words": pa.array([known] * (size + 1), pa.int64()),
                "train_docs": pa.array([train_docs] * (size + 1), pa.int64()),
                "cells": pa.array([None] * size + [cells.tolist()], pa.list_(pa.int64())),
                "cell_counts": pa.array([None] * size + [n.tolist()], pa.list_(pa.int64())),
            }
        )

    answers = corpus_counts(dealt, blocks)
    both = dealt.groupBy("block").cogroup(answers.groupBy("block"))
    return both.applyInArrow(count, _COUNTED.format(dict(docs.dtypes)["doc_id"]))


def score_corpus(docs: DataFrame) -> DataFrame:
    """n_tokens, n_known, train_tokens, base_score and score of every document.

    `docs` has doc_id, text and `learned`, which says whether the model learns
    from a document. base_score is the text's log10 probability by add-one word
    counts, score that by the interpolated model.
    """
    # checkpoint: weights must be known before the first score
    counted = count_tokens(docs).checkpoint()
    cells = (
        counted.filter("cells IS NOT NULL")
        .select("train_tokens", "train_words", F.explode(F.arrays_zip("cells", "cell_counts")).alias("cell"))
        .groupBy("train_tokens", "train_words", F.col("cell.cells").alias("cell"))
        .agg(F.sum("cell.cell_counts").alias("n"))
        .toPandas()  # cells are steps of shares, not tokens: their number is bounded
    )
    unknown = 1 / (int(cells.train_words.max()) + 1) if len(cells) else 1.0
    weights = learn_weights(cells.cell.to_numpy(np.int64), cells.n.to_numpy(float), unknown)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            found = np.zeros(batch.num_rows)
            sizes, packed = batch.column("n_tokens").to_pylist(), batch.column("packed")
            totals, documents = batch.column("train_tokens").to_pylist(), batch.column("train_docs").to_pylist()
            for row, size in enumerate(sizes):
                data = unpress(packed[row].as_py())
                cut = 1 + data[0] * size
                word, pair = unpack(data[:cut]).astype(float), unpack(data[cut:]).astype(float)
                context = np.concatenate(([documents[row]], word[:-1]))
                weight = weights[bucket(context)]
                chance = weight[:, 0] * pair / np.maximum(context, 1) + weight[:, 1] * word / max(totals[row], 1)
                found[row] = np.log10(chance + weight[:, 2] * unknown).sum()
            yield pa.RecordBatch.from_arrays([*batch.select(columns).columns, pa.array(found)], names=[*columns, "score"])

    columns = ["doc_id", "learned", "n_tokens", "n_known", "train_tokens", "base_score"]
    kinds = dict(counted.dtypes)
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in columns), "score double"])
    return counted.filter("cells IS NULL").select(*columns, "train_docs", "packed").mapInArrow(score, schema)
