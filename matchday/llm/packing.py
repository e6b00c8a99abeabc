"""Packing of tokenized documents into training sequences by vector best-fit.

Documents are encoded and closed with an end id, and only those longer than a
sequence are cut. Pieces are dealt evenly to groups that tasks pack on their
own. Within a group, from the longest piece to the shortest, each goes into
the open sequence that it leaves the least room in, among those that hold it
under every limit: tokens, documents and attention cost (squared lengths).

Null and empty texts are one end id. Repeated rows are packed each.
`pack_documents` joins placements to pieces by `doc_id`, which must therefore be
unique and not null there. Empty tables give no sequences.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.tokens import word_encoder
from matchday.llm.words import Words, slices, sums
from matchday.plans.store import ensure_checkpoint_dir

SEQUENCE_TOKENS = 4096
END_ID = 1

#: Pieces that one task packs together; larger groups waste less and take longer.
GROUP_SIZE = 16_384

#: What the room left in tokens, documents and attention cost weighs in the choice of a sequence.
WEIGHTS = (1.0, 0.01, 0.01)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """doc_id, piece, start, length and `ids` (little-endian unsigned 32-bit) of the pieces of every document.

    `tokenizer` is the path of a tokenizer file, read by the driver.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in slices(batches):
            words = Words(batch.column("text"))
            found, sizes = encoder.encode(words)
            totals = sums(sizes, words.bounds) + 1
            ends = np.cumsum(totals)
            ids = np.full(ends[-1], end_id, "<u4")
            inner = np.ones(len(ids), bool)
            inner[ends - 1] = False
            ids[inner] = found
            pieces = -(-totals // length)
            rows = np.repeat(np.arange(len(totals)), pieces)
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * length
            sizes = np.minimum(totals[rows] - start, length)
            bounds = np.concatenate(([0], np.cumsum(sizes * 4))).astype(np.int32)
            blobs = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(sizes), blobs],
                names=["doc_id", "piece", "start", "length", "ids"],
            )

    columns = docs.select("doc_id", "text")
    kind = dict(columns.dtypes)["doc_id"]
    return columns.mapInArrow(encode, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: np.ndarray, limits: tuple[float, float, float], weights: tuple[float, ...] = WEIGHTS) -> np.ndarray:
    """Sequence of each piece, numbered from 0.

    Limits are tokens, documents and attention cost of a sequence. A piece that
    no empty sequence could hold is put alone.
    """
    scale = np.array(limits, float)
    needs = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1) / scale
    room = np.empty((len(lengths), 3))
    opened, chosen = 0, np.empty(len(lengths), np.int64)
    weight, least = np.array(weights), needs[:, 0].min(initial=1.0)
    live = np.zeros(0, np.int64)  # sequences that may still take a piece
    for at in np.argsort(-lengths, kind="stable"):
        need = needs[at]
        left = room[live] - need
        fits = np.flatnonzero((left >= -1e-12).all(1))
        if len(fits):
            into = live[fits[np.argmin((left[fits] ** 2) @ weight)]]
        else:
            into, opened = opened, opened + 1
            room[into] = 1.0
            live = np.append(live, into)
        room[into] -= need
        chosen[at] = into
        if room[into, 0] < least - 1e-12:
            live = live[live != into]
    return chosen


def place_pieces(
    pieces: DataFrame,
    length: int = SEQUENCE_TOKENS,
    most_documents: int | None = None,
    most_attention: int | None = None,
    group_size: int = GROUP_SIZE,
) -> DataFrame:
    """The rows of `pieces` (doc_id, piece, length and further narrow columns) with sequence_id and offset.

    Without a limit of its own, a sequence may hold as many documents, and cost
    as much attention, as its tokens allow.
    """
    limits = (length, most_documents or length, most_attention or length**2)
    groups = -(-pieces.count() // group_size) or 1

    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        chosen = best_fit(lengths, limits)
        order = np.lexsort((np.arange(len(lengths)), chosen))
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.searchsorted(chosen[order], chosen[order])
        offset = np.empty(len(lengths), np.int64)
        offset[order] = before - before[first]
        sequence = table.column("group").to_numpy() * (1 << 32) + chosen
        placed = table.drop_columns("group").append_column("sequence_id", pa.array(sequence))
        return placed.append_column("offset", pa.array(offset))

    schema = ", ".join([*(f"`{c}` {t}" for c, t in pieces.dtypes), "sequence_id bigint", "offset bigint"])
    return (
        pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups).cast("long")))
        .groupBy("group")
        .applyInArrow(pack, schema)
    )


def pack_documents(
    docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, most_documents: int | None = None
) -> DataFrame:
    """Every piece of the documents with its ids, sequence_id and offset.

    The pieces are kept as a table in the session's checkpoint folder, which the result reads.
    """
    spark, pieces = docs.sparkSession, token_pieces(docs, tokenizer, length)
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/pieces-{uuid.uuid4().hex}"
    pieces.write.parquet(folder)  # encoding takes far longer than reading the ids again
    pieces = spark.read.schema(pieces.schema).parquet(folder)
    placed = place_pieces(pieces.select("doc_id", "piece", "length"), length, most_documents).drop("length")
    return pieces.join(placed, ["doc_id", "piece"])
