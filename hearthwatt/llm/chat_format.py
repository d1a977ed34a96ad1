r"""Format conversations as ChatML training text with a loss mask.

Each turn is rendered as ``<|im_start|>role\ntext<|im_end|>\n``. To prevent special token injection, a backslash
is inserted after every ``<`` that is followed by ``|`` or a backslash. :func:`parse_turns` is the inverse.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.llm.arrays import (
    BATCH_BYTES,
    flatten_texts,
    sizes_to_offsets,
    rebatch_by_text_size,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_ESCAPE = "<\\"
# A line feed would end the role. ``_ESCAPE`` otherwise only precedes ``|`` or a backslash, so this is unambiguous.
_ESCAPED_LINE_FEED = _ESCAPE + "n"
_PART_KEY = ["conv_id", "section", "part"]


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    section_turns: int = 4_096,
    part_bytes: int = BATCH_BYTES,
    together: bool = False,
) -> DataFrame:
    """Assemble rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training text.

    Returns ``conv_id``, ``section``, ``part``, ``n_turns``, the ``formatted`` text, and ``loss_spans``:
    the half-open code point ranges covering the texts of ``trained_roles``. Other columns are dropped.

    A typical conversation yields one row. A very long one is distributed across tasks in sections of
    ``section_turns`` turn numbers, which are split at turn boundaries into parts of about ``part_bytes``.
    Concatenating its rows by section and part gives the full conversation. A single text is never split.
    With ``together``, a conversation's rows are contiguous within one partition, which requires a second
    shuffle only if there are multiple sections.

    Null roles and texts are treated as empty. Rows with a null ``conv_id`` form one conversation. Null turn
    numbers sort last, ties are broken by role and text, and duplicate rows are preserved.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    escaped_turns = turns.select(
        F.col("conv_id").cast("long"),
        F.call_function("div", turn, F.lit(section_turns)).alias("section"),
        turn.alias("turn"),
        F.replace(_escape_column("role"), F.lit("\n"), F.lit(_ESCAPED_LINE_FEED)).alias(
            "role"
        ),
        _escape_column("text").alias("text"),
        F.coalesce(F.col("role").isin(*trained_roles), F.lit(False)).alias("trained"),
    )
    section_window = Window.partitionBy("conv_id", "section").orderBy(
        "turn", "role", "text"
    )
    turn_bytes = (
        F.octet_length("role").cast("long")
        + F.octet_length("text")
        + len(TURN_START + "\n" + TURN_END)
    )
    preceding_bytes = F.sum(turn_bytes).over(
        section_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    part = F.call_function(
        "div", F.coalesce(preceding_bytes, F.lit(0)), F.lit(part_bytes)
    )
    parts = (
        escaped_turns.withColumn("part", part)
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
        .mapInArrow(
            _assemble_parts,
            "conv_id long, section long, part long, n_turns long, formatted string, "
            "loss_spans array<struct<start: long, stop: long>>",
        )
    )
    if together and escaped_turns.agg(F.min("section") < F.max("section")).first()[0]:
        return parts.repartition("conv_id").sortWithinPartitions(*_PART_KEY)
    return parts


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation back into ``(role, text)`` pairs."""
    turns = (
        turn.removeprefix(TURN_START).split("\n", 1)
        for turn in formatted.split(TURN_END)[:-1]
    )
    return [
        (unescape_text(role.replace(_ESCAPED_LINE_FEED, "\n")), unescape_text(text))
        for role, text in turns
    ]


def unescape_text(text: str) -> str:
    """Restore the original text of a turn or a single loss span."""
    return text.replace(_ESCAPE, "<")


def _escape_column(name: str) -> Column:
    return F.regexp_replace(
        F.coalesce(F.col(name).cast("string"), F.lit("")), r"<(?=[|\\])", r"<\\"
    )


def _assemble_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assemble sorted turns into parts, buffering each batch's last part as it may continue in the next batch."""
    pending = []
    for batch in rebatch_by_text_size(batches):
        turns = pa.concat_batches([*pending, batch])
        boundaries = _part_offsets(turns)
        pending = [turns[boundaries[-2] :]]
        if len(boundaries) > 2:
            yield _assemble_batch(turns[: boundaries[-2]], boundaries[:-1])
    for turns in pending:
        yield _assemble_batch(turns, _part_offsets(turns))


def _part_offsets(turns: pa.RecordBatch) -> np.ndarray:
    keys = np.array(
        [turns[name].dictionary_encode("encode").indices for name in _PART_KEY]
    )
    return np.flatnonzero(np.concatenate([[True], np.diff(keys).any(axis=0), [True]]))


def _assemble_batch(turns: pa.RecordBatch, boundaries: np.ndarray) -> pa.RecordBatch:
    """Build one row per part by scattering the five segments of every turn into a single buffer."""
    prefix, line_feed, suffix = (
        pa.repeat(marker, len(turns)) for marker in (TURN_START, "\n", TURN_END)
    )
    segments = [prefix, turns["role"], line_feed, turns["text"], suffix]
    stride, text_index = len(segments), 3
    byte_offsets = sizes_to_offsets(
        np.column_stack([pc.binary_length(segment) for segment in segments]).ravel()
    )
    char_offsets = sizes_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )

    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    for i, segment in enumerate(segments):
        _scatter(segment, byte_offsets[i:-1:stride], np.frombuffer(buffer, np.uint8))
    part_offsets = pa.py_buffer(byte_offsets[stride * boundaries])
    formatted = pa.Array.from_buffers(
        pa.large_string(), len(boundaries) - 1, [None, part_offsets, buffer]
    )

    trained_indices = np.flatnonzero(turns["trained"].to_numpy(zero_copy_only=False))
    part_starts = np.repeat(
        char_offsets[stride * boundaries[:-1]], np.diff(boundaries)
    )[trained_indices]
    span_bounds = [
        char_offsets[stride * trained_indices + text_index + side] - part_starts
        for side in (0, 1)
    ]
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "stop"])
    return pa.record_batch(
        {
            **{name: turns[name].take(boundaries[:-1]) for name in _PART_KEY},
            "n_turns": np.diff(boundaries),
            "formatted": formatted.cast(pa.string()),
            "loss_spans": pa.ListArray.from_arrays(
                trained_indices.searchsorted(boundaries).astype(np.int32), spans
            ),
        }
    )


def _scatter(segment: pa.Array, dest_offsets: np.ndarray, dest: np.ndarray) -> None:
    """Copy each value to its offset in ``dest``, in chunks because indices take eight bytes per byte copied."""
    data, offsets = flatten_texts(segment)
    for start in range(0, len(data), BATCH_BYTES):
        stop = min(start + BATCH_BYTES, len(data))
        shifts = np.repeat(
            dest_offsets - offsets[:-1], np.diff(offsets.clip(start, stop))
        )
        dest[shifts + np.arange(start, stop)] = data[start:stop]
