"""Utilities for grouping half-open word or byte ranges by document and removing them from texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from luxfield.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    run_start_mask,
    find_runs,
)
from luxfield.llm.exchange import Exchange, build_records
from luxfield.llm.texts import TextBuffer, to_list_array

SPANS_TYPE = "array<struct<start: long, end: long>>"
SPAN_DTYPE = np.dtype(
    [("route", "<u4"), ("doc", "<i8"), ("start", "<u4"), ("length", "<u4")]
)


def merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each document, returning them sorted by document and start."""
    order = np.lexsort((starts, doc_ids))
    doc_ids = doc_ids[order]
    starts = starts[order].astype(np.int64)
    ends = ends[order].astype(np.int64)
    # Offset each document into a disjoint range so that a single running maximum works across all documents.
    doc_offsets = np.cumsum(run_start_mask(doc_ids)) << 33
    max_ends = np.maximum.accumulate(doc_offsets + ends)
    group_starts = np.flatnonzero(
        doc_offsets + starts > np.concatenate([[-1], max_ends])[:-1]
    )
    return (
        doc_ids[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )


def send_spans(
    exchange: Exchange,
    sender: int,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Merge spans and pack them for a shuffle by document id."""
    doc_ids, starts, ends = merge_spans(doc_ids, starts, ends)
    spans = build_records(
        SPAN_DTYPE,
        exchange.route_of(doc_ids),
        doc=doc_ids,
        start=starts,
        length=ends - starts,
    )
    return exchange.pack(spans, sender)


def gather_spans(exchange: Exchange, packets: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the merged ``spans`` of each document that has at least one span."""

    def merge_by_document(_: int, spans: np.ndarray) -> pa.RecordBatch:
        doc_ids, starts, ends = merge_spans(
            spans["doc"], spans["start"], spans["start"] + spans["length"]
        )
        run_starts, counts = find_runs(doc_ids)
        return pa.record_batch(
            {
                "doc_id": doc_ids[run_starts],
                "spans": spans_to_arrow(counts, starts, ends),
            }
        )

    return exchange.deliver(
        packets, SPAN_DTYPE, merge_by_document, f"doc_id long, spans {SPANS_TYPE}"
    )


def spans_to_arrow(
    counts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Build an Arrow column of ``SPANS_TYPE`` with ``counts[i]`` spans in row ``i``."""
    return to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        counts_to_offsets(counts),
    )


def spans_from_arrow(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the counts, starts and ends of a ``spans_to_arrow`` column. Null rows are treated as empty."""
    starts, ends = column.flatten().flatten()
    return (
        column.value_lengths().fill_null(0).to_numpy(),
        starts.to_numpy(),
        ends.to_numpy(),
    )


def remove_spans(
    texts: TextBuffer, counts: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the given byte spans from each text. Each text's spans must be sorted and disjoint."""
    text_ids = counts_to_segment_ids(counts)
    bounds = np.minimum(
        np.stack([starts, ends]) + texts.offsets[text_ids], texts.offsets[text_ids + 1]
    )
    split_points = np.sort(
        np.concatenate([texts.offsets[:-1], bounds.ravel(), texts.offsets[1:]])
    )
    retained_segments = texts.cut_at(split_points).take(
        np.arange(0, len(split_points), 2)
    )
    return pc.binary_join(
        to_list_array(retained_segments, counts_to_offsets(counts + 1)), b""
    )
