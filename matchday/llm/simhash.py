"""Near-duplicate documents by SimHash fingerprints, searched with vantage points.

Every document gets a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in few bits are linked, directly or through others. The
search is a vantage-point tree over the different fingerprints. Its root splits
them by the value of one block of bits: of three blocks, two differing bits
leave one alike, so there is a tree for each. Below, each level splits by the
Hamming distance to a vantage point, and a fingerprint is looked for in every
leaf that the triangle inequality leaves open, so no pair is missed. Leaves are
compared in parallel and only links that join different groups are kept, however
large a group of near copies is.

A leaf holds few fingerprints but near ones, so the pairs compared grow with the
input: levels are added before the blocks of unrelated texts fill up.

Texts without a word (null, empty, white space) share fingerprint zero and are
linked like any others; texts shorter than a shingle hash all their words.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from matchday.llm.components import connected_components
from matchday.llm.words import slices

#: Words of a shingle, and the seed of its XXH64 hash.
SHINGLE_WORDS, SEED = 3, 42

#: Fingerprints of near-duplicates differ in so many bits at most.
MOST_BITS = 2

#: Unrelated fingerprints that a leaf should hold at most; sets the depth of the trees.
LEAF_SIZE = 256

#: Rows that are compared in one task, in whole leaves.
TASK_ROWS = 200_000

#: Fingerprints that vantage points are chosen from.
SAMPLE = 1024


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits that are set in over half of the shingles' hashes."""
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle_words, len(words))
    starts, ends = (ends - lengths)[: len(words) - size + 1], ends[size - 1 :]
    counts = np.zeros(64, np.int64)
    for first in range(0, len(starts), 1 << 16):
        bounds = zip(starts[first : first + (1 << 16)].tolist(), ends[first : first + (1 << 16)].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in bounds], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and `bits` (the fingerprint as a signed number) of every document."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pc.fill_null(batch.column("text"), "").cast(pa.large_binary())
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    columns = docs.select("doc_id", "text")
    return columns.mapInArrow(measure, f"doc_id {dict(columns.dtypes)['doc_id']}, bits bigint")


def choose_vantage_points(sample: np.ndarray, depth: int) -> list[int]:
    """Fingerprints whose distances, taken together, leave the fewest pairs of the sample in one leaf."""
    distances = np.bitwise_count(sample[:64, None] ^ sample[None, :]).astype(np.int64)
    chosen, leaf = [], np.zeros(len(sample), np.int64)
    for _ in range(depth):
        together = [(np.unique(leaf * 65 + d, return_counts=True)[1] ** 2).sum() for d in distances]
        best = int(np.argmin(together))
        chosen.append(int(sample[best].view(np.int64)))
        leaf = leaf * 65 + distances[best]
    return chosen


def open_leaves(depth: int, most_bits: int) -> list[int]:
    """How far from its own leaf a fingerprint must look, as differences of leaf numbers; each pair of leaves once.

    If two fingerprints differ in b bits, their distances to any vantage point
    differ by b at most, and by an even number just if b is even.
    """
    steps = {
        step
        for bits in range(most_bits + 1)
        for step in itertools.product(range(-bits, bits + 1, 2) if bits else (0,), repeat=depth)
    }
    return sorted({n for step in steps if (n := sum(s * 128**k for k, s in enumerate(step))) >= 0})


def _joined(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least node that each of `size` nodes reaches over the links a-b."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def _blocks(most_bits: int) -> int:
    """Blocks of bits of which one is alike in any two near fingerprints."""
    return max(most_bits + 1, 2)


def _depth(size: int, most_bits: int, leaf_size: int) -> int:
    """Levels of vantage points that keep unrelated fingerprints of a leaf below `leaf_size`."""
    depth, expected = 1, size / 2 ** (64 // _blocks(most_bits)) / 10  # the densest distances hold a tenth, then a fifth
    while expected > leaf_size:
        depth, expected = depth + 1, expected / 5
    return depth


def _near_in_leaf(bits: np.ndarray, home: np.ndarray, most_bits: int) -> np.ndarray:
    """Links that connect the near pairs of a leaf: those at home there, and those with visitors."""
    homes, links = bits[home], [np.zeros((0, 2), np.uint64)]
    rows = max(1, (1 << 20) // max(len(homes), 1))
    for first in range(0, len(bits), rows):
        a, b = np.nonzero(np.bitwise_count(bits[first : first + rows, None] ^ homes[None, :]) <= most_bits)
        ends = np.stack([bits[first + a], homes[b]])
        ends = ends[:, ends[0] != ends[1]]
        if ends.size:
            nodes, place = np.unique(ends, return_inverse=True)
            label = _joined(len(nodes), *place.reshape(ends.shape))
            hung = np.flatnonzero(label != np.arange(len(nodes)))
            links.append(np.stack([nodes[hung], nodes[label[hung]]], 1))
    return np.concatenate(links)


def near_links(different: DataFrame, most_bits: int = MOST_BITS, leaf_size: int = LEAF_SIZE) -> DataFrame:
    """Links (a, b) that connect all fingerprints (`bits`, each once) within `most_bits` of each other."""
    size = different.count()
    depth = _depth(size, most_bits, leaf_size)
    sample = different.orderBy(F.xxhash64("bits")).limit(SAMPLE).toPandas().bits.to_numpy(np.int64).view(np.uint64)
    vantage = choose_vantage_points(sample, depth) if len(sample) else [0] * depth
    looks = open_leaves(depth, most_bits)

    def distance(point: int) -> Column:
        return F.bit_count(F.col("bits").bitwiseXOR(F.lit(point))).cast("long")

    width = -(-64 // _blocks(most_bits))
    blocks = [
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("bits", k * width).bitwiseAND((1 << width) - 1).alias("value"))
        for k in range(_blocks(most_bits))
    ]
    own = sum((distance(v) * 128**k for k, v in enumerate(vantage)), F.lit(0))
    visits = (
        different.select("bits", own.alias("own"), F.inline(F.array(*blocks)))
        .select("*", F.explode(F.array(*(F.lit(n).cast("long") for n in looks))).alias("step"))
        .select(F.xxhash64("block", "value", F.col("own") + F.col("step")).alias("leaf"), "bits", (F.col("step") == 0).alias("home"))
    )
    tasks = size * len(blocks) * len(looks) // TASK_ROWS + 1

    def compare(table: pa.Table) -> pa.Table:
        """Compares the fingerprints of each leaf dealt to a task; most leaves hold a single one."""
        leaf = table.column("leaf").to_numpy()
        order = np.argsort(leaf, kind="stable")
        leaf, bits = leaf[order], table.column("bits").to_numpy().view(np.uint64)[order]
        home = table.column("home").to_numpy()[order]
        starts = np.flatnonzero(np.concatenate(([True], leaf[1:] != leaf[:-1])))
        sizes, at_home = np.diff(np.append(starts, len(leaf))), np.add.reduceat(home.astype(np.int64), starts)
        links = [np.zeros((0, 2), np.uint64)]
        for k in np.flatnonzero((sizes > 1) & (at_home > 0)):
            rows = slice(starts[k], starts[k] + sizes[k])
            links.append(_near_in_leaf(bits[rows], home[rows], most_bits))
        found = np.concatenate(links).view(np.int64)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    dealt = visits.groupBy(F.pmod("leaf", F.lit(tasks)).alias("task"))
    return dealt.applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id (least linked doc_id) of every document."""
    # checkpoints: texts are read once; the different fingerprints are counted, sampled and searched
    marked = fingerprints(docs, shingle_words).checkpoint()
    different = marked.groupBy("bits").agg(F.min("doc_id").alias("least")).checkpoint()
    groups = connected_components(near_links(different.select("bits"), most_bits))
    # groups are settled among the different fingerprints, so documents are joined only once
    grouped = different.join(groups, different.bits == groups.node, "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("component")
    )
    first = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(first, "component").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )
