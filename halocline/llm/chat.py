"""Rebuilds conversations from a chat service's event log and renders them for training.

The log is partitioned by conversation and sorted by sequence number. Events are then replayed to
get the final state of each message, and the messages are rendered with a chat template.

An event has `conv_id`, `seq`, `turn`, `message_id`, `kind`, `role` and `text`. Messages are keyed
and ordered by (`turn`, `message_id`). The event kinds are:

- `message` writes a complete message, or starts a streamed one;
- `delta` appends a streamed chunk to it;
- `edit` replaces its text, and `regenerate` restarts it. Both rewind the conversation to that
  turn: any existing later turns responded to the old content, so they are dropped;
- `delete` removes the message.

To keep a long conversation from exceeding one task or one row, each is split into *parts* with a
fixed number of turns. Nearly all have a single part; otherwise, concatenate the parts in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, floor, lit, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

EVENT_TYPES = dict.fromkeys(
    ("conv_id", "seq", "turn", "message_id"), "long"
) | dict.fromkeys(("kind", "role", "text"), "string")
_REWIND_KINDS = ("edit", "regenerate")
_EVENT_KINDS = ("message", *_REWIND_KINDS, "delta", "delete")

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RENDERED_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", "part", "n_turns"), pa.int64())
    | {"text": pa.string(), "loss_spans": pa.list_(_SPAN_TYPE)}
)
_CHARS_PER_BATCH = 2**22


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `opening`, role, `separator`, text and `closing`, plus a newline.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each marker. This prevents content from injecting a turn, and `unescape` reverses it.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        markers = self._markers()
        first_chars = {m[:1] for m in markers}
        other_chars = "".join(m[1:] for m in markers)
        has_prefix_conflict = sum(
            marker.startswith(other) for marker in markers for other in markers
        ) > len(markers)
        if (
            has_prefix_conflict
            or min(map(len, markers)) < 2
            or first_chars & set(other_chars)
            or "\\" in "".join(markers)
        ):
            raise ValueError(
                "Markers need two characters or more, none a backslash. No marker may begin "
                "another, and their first characters may occur nowhere else in them."
            )

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for marker in self._markers():
            text = text.replace(marker, f"{marker[0]}\\{marker[1:]}")
        return text

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns, returning the text and the spans included in the loss."""
        chunks, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self.opening}{self.escape(role)}{self.separator}"
            body = self.escape(text)
            if role in self.loss_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            chunks.append(f"{header}{body}{self.closing}\n")
            offset += len(chunks[-1])
        return "".join(chunks), spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse text produced by `render` back into (role, text) turns."""
        turn_pattern = "(.*?)".join(map(re.escape, self._markers()))
        matches = re.findall(turn_pattern, rendered, flags=re.DOTALL)
        return [(self.unescape(role), self.unescape(text)) for role, text in matches]

    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Return `conv_id`, `part`, `n_turns`, the rendered `text` and `loss_spans` for each part.

    Each span (`start`, `end`) holds the character offsets of a message text whose role is in
    `template.loss_roles`.

    Redelivered events are deduplicated, and events with a null or unknown kind are ignored.
    A null `text` is treated as empty, and a null `role` keeps the message's current role
    (initially empty). Null numeric fields default to -1, except that a null `conv_id` forms its
    own conversation. Ties on `seq` are broken by kind, in the order listed in the module
    docstring, then by content. A delta for a missing message is ignored. A part with no remaining
    messages has an empty text. Other columns are dropped, and an empty log returns no rows.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1.")
    typed_df = events.select(
        [col(name).cast(dtype) for name, dtype in EVENT_TYPES.items()]
    )
    log_df = typed_df.where(col("kind").isin(*_EVENT_KINDS)).fillna(
        -1, ["seq", "turn", "message_id"]
    )
    log_df = log_df.fillna("", ["text"]).withColumn(
        "part", floor(col("turn") / turns_per_part)
    )
    log_df = log_df.withColumn(
        "rank", array_position(lit(list(_EVENT_KINDS)), col("kind"))
    )

    sort_cols = ("conv_id", "part", "seq", "rank", "turn", "message_id", "role", "text")
    combined_df = log_df.unionByName(
        _find_cross_part_rewinds(log_df), allowMissingColumns=True
    )
    sorted_df = combined_df.repartition("conv_id", "part").sortWithinPartitions(
        *sort_cols
    )
    return sorted_df.mapInArrow(
        partial(_render_conversations, template=template),
        from_arrow_schema(_RENDERED_SCHEMA),
    )


def _find_cross_part_rewinds(log_df: DataFrame) -> DataFrame:
    """For each part, return the latest event that rewound its conversation to an earlier part."""
    rewind = when(col("kind").isin(*_REWIND_KINDS), struct("seq", "rank", "turn"))
    latest_df = log_df.groupBy("conv_id", "part").agg(F.max(rewind).alias("rewind"))
    conv_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    propagated_df = latest_df.withColumn(
        "rewind", F.max("rewind").over(preceding_window)
    ).dropna(subset="rewind")
    return propagated_df.select(
        "conv_id", "part", "rewind.*", lit("rewind").alias("kind")
    )


def _render_conversations(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    events = (event for batch in batches for event in batch.to_pylist())
    deduped_events = (event for event, _ in groupby(events))
    rows, buffered_chars = [], 0
    for (conv_id, part), part_events in groupby(
        deduped_events, itemgetter("conv_id", "part")
    ):
        turns = _replay_events(part_events)
        text, spans = template.render(turns)
        rows.append((conv_id, part, len(turns), text, spans))
        buffered_chars += len(text) + 64
        if buffered_chars > _CHARS_PER_BATCH:
            yield pa.record_batch(list(zip(*rows)), schema=_RENDERED_SCHEMA)
            rows, buffered_chars = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RENDERED_SCHEMA)


def _replay_events(events: Iterable[dict]) -> list[tuple[str, str]]:
    """Replay events and return the final role and text of each remaining message, in order."""
    messages: dict[tuple[int, int], tuple[str, list[str]]] = {}
    for event in events:
        kind = event["kind"]
        key = (event["turn"], event["message_id"])
        if kind in ("rewind", *_REWIND_KINDS):
            messages = {
                k: message for k, message in messages.items() if k[0] <= event["turn"]
            }
        if kind in ("message", *_REWIND_KINDS):
            current_role, _ = messages.get(key, ("", None))
            messages[key] = current_role if event["role"] is None else event["role"], [
                event["text"]
            ]
        elif kind == "delta" and key in messages:
            messages[key][1].append(event["text"])
        elif kind == "delete":
            messages.pop(key, None)
    return [(role, "".join(chunks)) for _, (role, chunks) in sorted(messages.items())]
