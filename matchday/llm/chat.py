"""Chat conversations as training text with token ids and a loss mask.

A whole conversation is rendered and encoded once, with the offsets of its
tokens; the spans of the assistant's texts are found among them by binary
search and make the loss mask. Control strings are tokens of their own, so a
token never reaches over the end of a text. What looks like a control string
inside a role or text is escaped, and `read_turns` gives back every turn as it
was.

Turns are ordered by turn, role and text, nulls first; repeated rows stay.
Null roles and texts are empty. A conversation makes one row, however its
turns are spread.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"

#: The role whose texts are learned from.
LEARNED_ROLE = "assistant"

_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    r"""Put a backslash into every `<|`, `<\|`, `<\\|` and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Take the backslash out again."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and where the texts of LEARNED_ROLE lie in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + SAYS, escape(text)
        parts += [head, body, END]
        at += len(head)
        if role == LEARNED_ROLE:
            spans.append((at, at + len(body)))
        at += len(body) + len(END)
    return "".join(parts), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    return [(unescape(role), unescape(body)) for role, body in _TURNS.findall(text)]


def tokens_in(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in one of the spans; all are sorted."""
    mask = np.zeros(len(starts), bool)
    for first, last in spans:
        if last > first:
            mask[np.searchsorted(ends, first, "right") : np.searchsorted(starts, last, "left")] = True
    return mask


@lru_cache(1)
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([TURN, SAYS, END])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


_TOKENS = "array<struct<id: int, start: int, end: int, learned: boolean>>"


def format_conversations(messages: DataFrame, tokenizer: str) -> DataFrame:
    """conv_id, `text` and `tokens` (id, start, end, learned; code points, end exclusive) of every conversation.

    `messages` has a row for each turn: conv_id, turn, role, text. `tokenizer`
    is the path of a byte-level tokenizer file, read by the driver.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                rendered = [
                    render([(t["role"] or "", t["text"] or "") for t in turns]) for turns in part.column("turns").to_pylist()
                ]
                texts = [text for text, _ in rendered]
                tokens = []
                for found, (_, spans) in zip(_tokenizer(definition).encode_batch(texts), rendered, strict=True):
                    bounds = np.array(found.offsets, np.int32).reshape(-1, 2)
                    tokens.append((np.array(found.ids, np.int32), bounds, tokens_in(bounds[:, 0], bounds[:, 1], spans)))
                bounds = np.concatenate([b for _, b, _ in tokens])
                columns = {
                    "id": np.concatenate([i for i, _, _ in tokens]),
                    "start": bounds[:, 0],
                    "end": bounds[:, 1],
                    "learned": np.concatenate([m for _, _, m in tokens]),
                }
                offsets = np.concatenate(([0], np.cumsum([len(i) for i, _, _ in tokens]))).astype(np.int32)
                structs = pa.StructArray.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array(texts), pa.ListArray.from_arrays(pa.array(offsets), structs)],
                    names=["conv_id", "text", "tokens"],
                )

    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return turns.mapInArrow(encode, f"conv_id {dict(messages.dtypes)['conv_id']}, text string, tokens {_TOKENS}")


def learned_texts(text: str, starts: np.ndarray, ends: np.ndarray, learned: np.ndarray) -> list[str]:
    """What the tokens under the loss mask cover, a text for each run of them."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], learned, [False])).astype(np.int8)))
    return [unescape(text[starts[a] : ends[b - 1]]) for a, b in edges.reshape(-1, 2)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of the turns and of the learned texts, read back from formatted conversations."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py()
                tokens = batch.column("tokens")[row].values
                start, end, learned = (tokens.field(c).to_numpy(zero_copy_only=False) for c in ("start", "end", "learned"))
                turns = read_turns(text)
                said = "".join(learned_texts(text, start, end, learned))
                rows.append(
                    {
                        "n_turns": len(turns),
                        "turns_sha256": sha256("".join(f"{role}\n{body}\n" for role, body in turns).encode()).hexdigest(),
                        "loss_chars": len(said),
                        "loss_sha256": sha256(said.encode()).hexdigest(),
                        "formatted_chars": len(text),
                    }
                )
            if rows:
                found = pa.RecordBatch.from_pylist(rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id"), *found.columns], names=["conv_id", *found.schema.names]
                )

    columns = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.mapInArrow(digest, f"conv_id {dict(formatted.dtypes)['conv_id']}, {columns}")
