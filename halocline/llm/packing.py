"""Sequence packing for training examples using vector bin packing.

Each sequence has three capacity limits: tokens, segments, and loss tokens, which determine the
memory needed for logits. Sequences are filled with the dot-product heuristic (Panigrahy et al.,
"Heuristics for Vector Bin Packing", 2011): among the examples that fit, pick the one whose demand
vector has the largest dot product with the remaining capacity, both normalized by the limits.

Each task tokenizes and packs its own partition, one pool at a time, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halocline.llm._blocks import block_bytes, rebatch_by_bytes, broadcast
from halocline.llm._tokens import TokenEncoder

_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "n_loss",
    "sequence_id",
    "offset",
)
_BINARY_COLUMNS = ("token_ids", "loss_mask")
_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(_NUMERIC_COLUMNS, pa.int64())
    | dict.fromkeys(_BINARY_COLUMNS, pa.binary())
)
_POOL_SIZE = 1024
_SEQUENCES_PER_PARTITION = 2**32


class SequenceLimits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096


class _Piece(NamedTuple):
    """A contiguous slice of one example's token ids, with its loss mask."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray
    mask: np.ndarray

    def demand(self) -> SequenceLimits:
        return SequenceLimits(len(self.ids), 1, int(np.count_nonzero(self.mask)))

    def cut(self, capacity: SequenceLimits) -> tuple[_Piece, _Piece]:
        """Split into the longest prefix that fits `capacity` and the remainder."""
        size = min(len(self.ids), capacity.tokens)
        if np.count_nonzero(self.mask[:size]) > capacity.loss_tokens:
            size = int(np.flatnonzero(self.mask[:size])[capacity.loss_tokens])
        head = self._replace(ids=self.ids[:size], mask=self.mask[:size])
        remainder = self._replace(
            start=self.start + size, ids=self.ids[size:], mask=self.mask[size:]
        )
        return head, remainder


def pack_examples(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: Column | str | None = None,
    max_gap: int | None = None,
    loss_spans: Column | str | None = None,
) -> DataFrame:
    """Tokenize each row and pack it into sequences, returning one row per piece.

    An example is the tokens of `prompt` (excluded from the loss), then `text`, then `end_id`. It
    is split only if it exceeds the limits on its own. If `max_gap` is set, an example is also split
    to fill a sequence that would otherwise have more than `max_gap` unused tokens.

    For multi-turn dialogues, `loss_spans` holds the character spans (`start`, `end`) of `text` that
    contribute to the loss, as produced by chat formatting. No token crosses a span boundary, and
    `end_id` always contributes to the loss. Spans may overlap, exceed the text and be unordered. A
    span containing a null is ignored, and a null list selects the whole text.

    Output columns are `doc_id`, `start` (within the example), `length`, `doc_tokens`, `n_loss`,
    `sequence_id`, `offset` (within the sequence, contiguous from 0), `token_ids` (little-endian
    uint32) and `loss_mask` (one byte per token, 1 for loss tokens). Sequence ids are unique but not
    consecutive. Other columns are dropped. A null text or prompt is treated as empty, so every row
    yields at least `end_id`. Document ids are passed through and may be null; duplicate rows are
    each packed. Empty input returns no rows. `tokenizer_path` need only be readable on the driver.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1.")
    spark = docs.sparkSession
    encoder = broadcast(spark, TokenEncoder(Path(tokenizer_path).read_text("utf-8")))
    optional_cols = [
        lit(None) if column is None else column for column in (prompt, loss_spans)
    ]
    inputs = docs.select("doc_id", "text", *optional_cols).toDF(
        "doc_id", "text", "prompt", "spans"
    )
    examples = inputs.select(
        col("doc_id").cast("long"),
        *(
            make_valid_utf8(col(name).cast("string")).alias(name)
            for name in ("text", "prompt")
        ),
        col("spans").cast("array<struct<start long, end long>>"),
    )

    tokenize = partial(
        _tokenize_into_pieces, encoder=encoder, end_id=end_id, limit=block_bytes(spark)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_pieces(tokenize(batches, limits), limits, max_gap)

    # Sort for determinism, so a task retried after executor loss packs the same sequences.
    sorted_examples = examples.sortWithinPartitions(examples.columns)
    return sorted_examples.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def assemble_sequences(pieces: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Return `segments`, plus `token_ids` and `loss_mask` padded to `length`, per `sequence_id`.

    Padding is excluded from the loss. Each segment holds a piece's `offset`, `length`, `n_loss` and
    `doc_id`, from which the attention mask can be derived.
    """

    def concat_and_pad(name: str, pad_bytes: bytes) -> Column:
        concatenated = aggregate(f"all.{name}", lit(b""), lambda acc, x: concat(acc, x))
        return rpad(concatenated, len(pad_bytes) * length, lit(pad_bytes)).alias(name)

    piece = struct("offset", "length", "n_loss", "doc_id", *_BINARY_COLUMNS)
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("all")
    )
    return grouped.select(
        "sequence_id",
        concat_and_pad("token_ids", pad_id.to_bytes(4, "little")),
        concat_and_pad("loss_mask", bytes(1)),
        transform("all", lambda segment: segment.dropFields(*_BINARY_COLUMNS)).alias(
            "segments"
        ),
    )


def _tokenize_into_pieces(
    batches: Iterator[pa.RecordBatch],
    limits: SequenceLimits,
    encoder: Broadcast,
    end_id: int,
    limit: int,
) -> Iterator[_Piece]:
    """Tokenize examples, splitting them only as needed to fit an empty sequence."""
    end_token = np.array([end_id], "<u4")
    for block in rebatch_by_bytes(batches, ("prompt", "text"), limit):
        doc_ids, *content_columns = block.to_pydict().values()
        examples = list(map(_split_by_loss_spans, *content_columns))
        encoded = iter(
            encoder.value.encode(pa.array([*chain(*examples)], pa.large_string()))
        )
        for doc_id, text_chunks in zip(doc_ids, examples):
            token_chunks = [*islice(encoded, len(text_chunks)), end_token]
            mask = np.repeat(
                np.arange(len(token_chunks)) % 2 == 1, list(map(len, token_chunks))
            )
            remainder = _Piece(doc_id, len(mask), 0, np.concatenate(token_chunks), mask)
            while len(remainder.ids):
                piece, remainder = remainder.cut(limits)
                yield piece


def _split_by_loss_spans(
    text: str | None, prompt: str | None, spans: list[dict | None] | None
) -> list[str]:
    """Split an example into alternating non-loss and loss chunks; both ends are non-loss."""
    text, prompt = text or "", prompt or ""
    if spans is None:
        return [prompt, text, ""]
    boundaries = [0]
    for start, end in sorted(
        (s["start"], s["end"]) for s in spans if s and None not in s.values()
    ):
        if end > max(start, boundaries[-1]):
            if len(boundaries) > 1 and start <= boundaries[-1]:
                boundaries[-1] = end
            else:
                boundaries += [max(start, 0), end]
    return [
        prompt,
        "",
        *(text[start:end] for start, end in pairwise([*boundaries, len(text)])),
    ]


def _pack_pieces(
    pieces: Iterator[_Piece], limits: SequenceLimits, max_gap: int | None
) -> Iterator[pa.RecordBatch]:
    """Pack one pool at a time, carrying the pieces of its last sequence over to the next pool."""
    next_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
    pool = list(islice(pieces, _POOL_SIZE))
    while pool:
        sequences = _fill_sequences(pool, limits, max_gap)
        if pool := list(islice(pieces, _POOL_SIZE)):
            pool += sequences.pop()
        rows = []
        for sequence_id, sequence in enumerate(sequences, next_sequence_id):
            offset = 0
            for piece in sequence:
                length, _, n_loss = piece.demand()
                numeric_values = (
                    piece.doc_id,
                    piece.start,
                    length,
                    piece.doc_tokens,
                    n_loss,
                )
                binary_values = piece.ids.tobytes(), piece.mask.tobytes()
                rows.append((*numeric_values, sequence_id, offset, *binary_values))
                offset += length
        next_sequence_id += len(sequences)
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=_PIECES_SCHEMA)


def _fill_sequences(
    pool: list[_Piece], limits: SequenceLimits, max_gap: int | None
) -> list[list[_Piece]]:
    capacity = np.array(limits, np.float64)
    demands = np.array([piece.demand() for piece in pool], np.float64).T.copy()
    unassigned = np.ones(len(pool), bool)
    sequences = []

    def select_by_dot_product(candidates: np.ndarray, remaining: np.ndarray) -> int:
        return int(np.argmax((remaining / capacity**2) @ demands * candidates))

    while unassigned.any():
        remaining, sequence = capacity.copy(), []
        while (
            candidates := unassigned & (demands <= remaining[:, None]).all(axis=0)
        ).any():
            best_idx = select_by_dot_product(candidates, remaining)
            sequence.append(pool[best_idx])
            remaining -= demands[:, best_idx]
            unassigned[best_idx] = False

        unused = SequenceLimits(*map(int, remaining))
        if (
            max_gap is not None
            and unused.tokens > max_gap
            and unused.segments
            and unassigned.any()
        ):
            best_idx = select_by_dot_product(unassigned, remaining)
            head, pool[best_idx] = pool[best_idx].cut(unused)
            demands[:, best_idx] = pool[best_idx].demand()
            sequence += [head] if len(head.ids) else []
        sequences.append(sequence)
    return sequences
