"""Helpers for arrays of text spans: ``kind``, ``start`` and exclusive ``end``, with zero-based code point offsets."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from listingloom.functions.binding import bind
from listingloom.llm.tables import (
    attach_lookup_column,
    content_id,
    prepare_join_sides,
    make_temp_column_name,
)
from listingloom.operators.keys import broadcast_if_small
from listingloom.storage import materialize

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
_SPAN_BYTES = 64


def attach_spans(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Join ``findings`` on ``content_id`` and add its ``spans`` as column ``name``, defaulting to an empty array."""
    lookup = broadcast_if_small(
        materialize(findings.select("content_id", "spans")), _estimate_row_bytes()
    )
    return attach_lookup_column(docs, content_id(), lookup, name).withColumn(
        name, coalesce(name, array().cast(SPANS_TYPE))
    )


def redact_spans(docs: DataFrame, findings: DataFrame, replacement: str) -> DataFrame:
    """Join ``findings`` on ``content_id`` and redact its ``spans`` from ``text``, keeping all rows and columns."""
    sides = prepare_join_sides(
        docs,
        content_id(),
        materialize(findings.select("content_id", "spans")),
        _estimate_row_bytes(),
    )
    spans_col = make_temp_column_name()
    joined = attach_lookup_column(
        sides.candidates, content_id(), sides.table, spans_col
    )
    return (
        joined.withColumn("text", redact_text(col("text"), col(spans_col), replacement))
        .drop(spans_col)
        .union(sides.others)
    )


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(
    spans: Column, sort_key: Callable[[Column], Sequence[Column]]
) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, ordered by ``sort_key``."""

    def to_sortable_struct(span: Column) -> Column:
        return struct(
            *sort_key(span),
            concat_ws(":", span["kind"], span["start"], span["end"]).alias("text"),
        )

    return array_join(sort_array(transform(spans, to_sortable_struct))["text"], ",")


def redact_text(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each contiguous range covered by ``spans`` with ``replacement``. Spans may overlap and be unsorted.

    When starts and ends are sorted independently, any text between the k-th end and the next start is uncovered.
    """
    ends = concat(array(lit(0)), sort_array(spans["end"]))
    starts = concat(sort_array(spans["start"]), array(length(text)))
    gaps = F.filter(
        zip_with(
            ends,
            starts,
            lambda end, start: struct(
                end.alias("first"), (start - end).alias("length")
            ),
        ),
        lambda gap, index: (gap["length"] > 0) | (index == 0) | (index == size(spans)),
    )

    def join_segments(chars: Column) -> Column:
        segments = transform(
            gaps,
            lambda gap: array_join(F.slice(chars, gap["first"] + 1, gap["length"]), ""),
        )
        return array_join(segments, replacement)

    # Slice a character array, because each substring call would scan the text from its start.
    return when(size(spans) > 0, bind(split(text, ""), join_segments)).otherwise(text)


def _estimate_row_bytes() -> Column:
    return (size("spans") + 1) * _SPAN_BYTES
