"""Format conversations as training examples with a loss mask, using any chat template.

A template is an opaque function from turns to text. It is called on successive prefixes of a
conversation, and the text each call appends is that turn's span. If a call changes earlier output,
the template rewrites history: the model would be trained on context it never sees at inference
time. A turn's text is separated from its delimiters by rendering a placeholder in its place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, batched, count, groupby, pairwise, repeat
from operator import add, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arpent.llm import chat_template
from arpent.llm.chat_template import Turn
from arpent.operators.joins import join_null_safe
from arpent.operators.ordering import with_range_blocks, with_preceding_row_count
from arpent.scratch import materialize_lookup

Template = Callable[[Sequence[Turn]], str]

_FORMATTED_SCHEMA = (
    "conv_id long, part long, whole boolean, formatted string, turns array<struct<role: string, "
    "start: int, end: int, text_start: int, text_end: int>>, rewritten_by int, "
    "loss_spans array<struct<start: int, end: int>>"
)
_PART_KEY = "conv_id", "part", "whole"
_PARSED_SCHEMA = "conv_id long, part long, whole boolean, said string, trained string, counts array<long>"
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, rewrites_history boolean"
)
# A number between private-use characters, which templates have no reason to escape or strip.
_PLACEHOLDER_FORMAT = "\ue000{}\ue001"
_ROW_BATCH_SIZE = 256


class TurnSpan(NamedTuple):
    """Zero-based, end-exclusive code point offsets of a turn and its text, or None if not found."""

    role: str
    start: int | None
    end: int | None
    text_start: int | None
    text_end: int | None


class RenderedConversation(NamedTuple):
    """A formatted conversation. ``rewritten_by`` is the first turn that changed earlier output."""

    formatted: str
    turns: list[TurnSpan]
    rewritten_by: int | None


def render_incrementally(
    turns: Sequence[Turn], template: Template
) -> RenderedConversation:
    """Render a conversation and compute its turn spans. Any preamble belongs to the first turn.

    A turn whose output was later rewritten has no span. Its text is still located in the final
    output, unless the template dropped it.
    """
    formatted = template(turns)
    previous = ""
    spans = []
    rewritten_by = None
    for index, turn in enumerate(turns):
        prefix = turns[: index + 1]
        current = template(prefix)
        is_append_only = current.startswith(previous)
        if not is_append_only and rewritten_by is None:
            rewritten_by = index
        if is_append_only and formatted.startswith(current):
            offsets = (
                len(previous),
                len(current),
                *_locate_text(prefix, index, current, template),
            )
        else:
            offsets = None, None, *_locate_text(turns, index, formatted, template)
        spans.append(TurnSpan(turn.role, *offsets))
        previous = current
    return RenderedConversation(formatted, spans, rewritten_by)


def format_conversations(
    turns: DataFrame,
    template: Template = chat_template.render,
    trained_roles: Sequence[str] = ("assistant",),
    max_turns: int = 256,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as training examples.

    Returns ``conv_id``, ``part``, the fields of :class:`RenderedConversation`, and ``loss_spans``,
    the text offsets for ``trained_roles``. A conversation longer than ``max_turns`` is split into
    parts with ``whole`` set to false, whose texts concatenate to the full rendering. Offsets are
    relative to their part, while ``rewritten_by`` is relative to the conversation.

    The default template renders each turn independently, so its parts are rendered in parallel.
    Custom templates may depend on any earlier turn, so all prefixes of a conversation are rendered
    in one task, which takes quadratic time. Turns that a template reorders stay in the same part.

    Rows are sorted by ``turn``, ``role`` and ``text``, nulls last, and duplicates are kept. A null
    role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """

    def build_examples(rows: Iterator[dict]) -> Iterator[tuple]:
        for (conv_id, first_part, is_whole), group in groupby(
            rows, itemgetter(*_PART_KEY)
        ):
            group_turns = [Turn(row["role"] or "", row["text"] or "") for row in group]
            render = chat_template.render_further if first_part else template
            chunks = _split_conversation(
                render_incrementally(group_turns, render), max_turns
            )
            for part, chunk in enumerate(chunks, first_part):
                trained_spans = (
                    span for span in chunk.turns if span.role in trained_roles
                )
                loss_spans = [
                    span[-2:] for span in trained_spans if span.text_start is not None
                ]
                yield conv_id, part, is_whole and len(chunks) == 1, *chunk, loss_spans

    sort_cols = ["turn", "role", "text"]
    rows = turns.selectExpr("bigint(conv_id) AS conv_id", *sort_cols)
    if template is chat_template.render:
        parts = _with_parts(rows, sort_cols, max_turns)
    else:
        parts = rows.selectExpr("*", "0L AS part", "true AS whole")
    parts = parts.repartition("conv_id", "part")
    sorted_df = parts.sortWithinPartitions(
        "conv_id", "part", *map(F.asc_nulls_last, sort_cols)
    )
    return _map_rows(sorted_df.drop("turn"), build_examples, _FORMATTED_SCHEMA)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation checksums and counts for examples in the default template.

    ``turns_sha256`` covers each parsed turn's role and text, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the loss mask. Unsplit
    conversations are hashed before the shuffle; split ones are hashed after it, part by part.
    """
    projected = examples.select(
        "conv_id", "part", "whole", "formatted", "loss_spans", "rewritten_by"
    )
    parsed = _map_rows(
        projected, lambda parts: map(_parse_part, parts), _PARSED_SCHEMA
    ).withColumns(
        {
            name: F.expr(f"if(whole, sha2({name}, 256), {name})")
            for name in ("said", "trained")
        }
    )
    sorted_df = parsed.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return _map_rows(sorted_df, _combine_parts, _AUDIT_SCHEMA)


def _parse_part(part: dict) -> dict:
    formatted = part["formatted"]
    turns = chat_template.parse(formatted)
    loss_segments = (
        formatted[span["start"] : span["end"]] for span in part["loss_spans"]
    )
    loss_text = "".join(map(chat_template.unescape, loss_segments))
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    counts = [
        len(turns),
        len(loss_text),
        len(formatted),
        int(part["rewritten_by"] is not None),
    ]
    return part | {"said": transcript, "trained": loss_text, "counts": counts}


def _combine_parts(rows: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        digests, totals = {
            "said": hashlib.sha256(),
            "trained": hashlib.sha256(),
        }, repeat(0)
        for part in parts:
            totals = list(map(add, totals, part["counts"]))
            for name, digest in digests.items():
                digest.update(part[name].encode())
        turns_hash, loss_hash = (
            part[n] if part["whole"] else digests[n].hexdigest() for n in digests
        )
        n_turns, n_loss_chars, n_chars, n_rewritten = totals
        yield conv_id, n_turns, turns_hash, n_loss_chars, loss_hash, n_chars, n_rewritten > 0


def _locate_text(
    turns: Sequence[Turn], index: int, output: str, template: Template
) -> tuple[int | None, int | None]:
    """Find the offsets of a turn's text in ``output`` by rendering a placeholder in its place."""
    placeholder = next(
        candidate
        for candidate in map(_PLACEHOLDER_FORMAT.format, count())
        if candidate not in output
    )
    patched_turns = [
        *turns[:index],
        turns[index]._replace(text=placeholder),
        *turns[index + 1 :],
    ]
    prefix, found, suffix = template(patched_turns).partition(placeholder)
    start = len(prefix)
    end = len(output) - len(suffix)
    if found and start <= end and output.startswith(prefix) and output.endswith(suffix):
        return start, end
    return None, None


def _split_conversation(
    conversation: RenderedConversation, max_turns: int
) -> list[RenderedConversation]:
    """Split every ``max_turns`` turns, provided all earlier turns end before later ones start."""
    formatted, spans, rewritten_by = conversation
    if len(spans) <= max_turns:
        return [conversation]
    turn_offsets = [
        [offset for offset in span[1:] if offset is not None] for span in spans
    ]
    ends = list(accumulate((max(offsets, default=0) for offsets in turn_offsets), max))
    starts = list(
        accumulate(
            (min(offsets, default=len(formatted)) for offsets in turn_offsets[::-1]),
            min,
        )
    )[::-1]
    candidates = range(max_turns, len(spans), max_turns)
    splits = [
        (index, ends[index - 1])
        for index in candidates
        if ends[index - 1] <= starts[index]
    ]

    chunks = []
    for (first, start), (last, end) in pairwise(
        [(0, 0), *splits, (len(spans), len(formatted))]
    ):
        relative_spans = [
            TurnSpan(
                role,
                *(None if offset is None else offset - start for offset in offsets),
            )
            for role, *offsets in spans[first:last]
        ]
        chunks.append(
            RenderedConversation(formatted[start:end], relative_spans, rewritten_by)
        )
    return chunks


def _with_parts(rows: DataFrame, sort_cols: Sequence[str], max_turns: int) -> DataFrame:
    """Add the ``part`` and ``whole`` columns. Only long conversations need row numbers."""
    turn_counts = rows.groupBy("conv_id").count()
    long_conv_ids = materialize_lookup(
        turn_counts.where(F.col("count") > max_turns).select("conv_id")
    )
    short_rows = join_null_safe(rows, long_conv_ids, ["conv_id"], "left_anti")
    long_rows = join_null_safe(rows, long_conv_ids, ["conv_id"], "left_semi")
    blocks = with_range_blocks(long_rows, ["conv_id", *sort_cols])
    numbered = with_preceding_row_count(blocks, ["conv_id"], ["block"], sort_cols)
    parts = numbered.selectExpr(*rows.columns, f"rows_before div {max_turns}", "false")
    return short_rows.selectExpr("*", "0L AS part", "true AS whole").union(parts)


def _map_rows(
    rows: DataFrame, transform: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform`` in batches to limit memory use."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        for results in batched(transform(records), _ROW_BATCH_SIZE):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return rows.mapInArrow(map_partition, schema)
