"""Remove repeated passages from a corpus using fixed-size block anchors.

Documents are split into blocks of half a window, so every window contains a complete block. The blocks are indexed
and probed with a block-sized sliding window at every word. A repeated passage therefore always produces a hit,
regardless of how its copies are aligned, and only the few words around each hit need a second pass.

Extending hits pairwise would be quadratic in the number of copies of a passage. Instead, each hit is extended to a
full window at every alignment, extensions are grouped by 128-bit fingerprint, and all occurrences after the first
are merged into maximal repeated spans. Both shuffles send each hash value at most once per chunk of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from luxfield.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    find_runs,
    bucketize_hashes,
    sum_segments,
)
from luxfield.llm.exchange import PACKET_SCHEMA, Exchange, build_records, route_count
from luxfield.llm.spans import (
    SPANS_TYPE,
    gather_spans,
    send_spans,
    spans_to_arrow,
    spans_from_arrow,
    remove_spans,
)
from luxfield.llm.texts import (
    WordSpans,
    iter_chunks,
    select_id_and_text,
    sort_deterministically,
    count_text_bytes,
)
from luxfield.session import materialize

# SETTLED records were already resolved within their chunk and are only forwarded to their document.
BLOCK, PROBE, SETTLED = range(3)

# The route stands in for the upper half of an anchor's hash. A hash collision only costs a failed extension.
ANCHOR_DTYPE = np.dtype(
    [("route", "<u4"), ("kind", "u1"), ("key", "<u4"), ("doc", "<i8"), ("word", "<i4")]
)
EXTENSION_DTYPE = np.dtype(
    [
        ("route", "<u4"),
        ("kind", "u1"),
        ("high", "<u8"),
        ("low", "<u8"),
        ("doc", "<i8"),
        ("word", "<i4"),
    ]
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, single_spaced: bool = False
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Words are delimited by ASCII whitespace. Occurrences are ordered by ``doc_id`` and then by position, and the
    first is kept. Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans``
    of word positions, and the remaining ``text``. The original whitespace is preserved unless ``single_spaced`` is
    set, which trims the text and separates words with a single space.

    Null text is treated as empty, and other columns are ignored. Rows with a null ID are returned without being
    deduplicated or matched against. Rows that share an ID count as one document: none takes precedence, and
    positions flagged in any of them are removed from all.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs = select_id_and_text(docs)
    exchange = Exchange(route_count(docs.sparkSession, count_text_bytes(docs)))
    candidate_starts = materialize(
        _find_candidate_starts(docs, (window + 1) // 2, exchange)
    )
    # Both joins keep all documents so that they can reuse a single shuffle of the texts.
    candidates = docs.join(candidate_starts, "doc_id", "left").withColumn(
        "text", when(isnotnull("spans"), col("text"))
    )
    docs_with_spans = docs.join(
        _find_duplicate_spans(candidates, window, exchange), "doc_id", "left"
    )
    remove_duplicates = partial(_remove_word_spans, single_spaced=single_spaced)
    return docs_with_spans.mapInArrow(
        remove_duplicates,
        f"doc_id long, n_words long, n_removed long, spans {SPANS_TYPE}, text string",
    )


def _find_candidate_starts(
    docs: DataFrame, block_size: int, exchange: Exchange
) -> DataFrame:
    """Return each document's ``spans`` of word positions where a repeated window could start."""

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            doc_ids = chunk["doc_id"].to_numpy()
            yield exchange.pack(
                _build_anchors(
                    doc_ids, WordSpans.of(chunk["text"]), block_size, exchange
                ),
                doc_ids[0],
            )

    def probe_anchors(route: int, anchors: np.ndarray) -> pa.RecordBatch:
        hits = anchors.compress(_is_hit(anchors))
        return send_spans(
            exchange,
            route,
            hits["doc"],
            np.maximum(hits["word"] - block_size + 1, 0),
            hits["word"] + 1,
        )

    packets = sort_deterministically(docs.dropna(subset="doc_id")).mapInArrow(
        send_anchors, PACKET_SCHEMA
    )
    return gather_spans(
        exchange, exchange.deliver(packets, ANCHOR_DTYPE, probe_anchors, PACKET_SCHEMA)
    )


def _build_anchors(
    doc_ids: np.ndarray, words: WordSpans, block_size: int, exchange: Exchange
) -> np.ndarray:
    """Build a chunk's distinct block and probe anchors, plus ``SETTLED`` hits for duplicates within the chunk."""
    counts = words.window_counts(block_size)
    text_idx = counts_to_segment_ids(counts)
    word_idx = concat_ranges(0, counts)
    hashes = rolling_hashes(words.hashes(), block_size)[
        words.offsets[text_idx] + word_idx
    ]
    order = np.argsort(hashes)
    run_starts, run_lengths = find_runs(hashes[order])

    kinds = np.full(len(hashes), SETTLED, np.uint8)
    kinds[order[run_starts]] = PROBE
    kinds[
        np.repeat(order[run_starts], run_lengths)[word_idx[order] % block_size == 0]
    ] = BLOCK
    distinct_idx = np.flatnonzero(kinds != SETTLED)
    duplicate_idx = np.sort(order[np.repeat(run_lengths > 1, run_lengths)])

    routes = np.concatenate(
        [
            bucketize_hashes(hashes[distinct_idx], exchange.routes),
            exchange.route_of(doc_ids)[text_idx[duplicate_idx]],
        ]
    )
    anchor_idx = np.concatenate([distinct_idx, duplicate_idx])
    anchors = build_records(
        ANCHOR_DTYPE,
        routes,
        kind=SETTLED,
        doc=doc_ids[text_idx[anchor_idx]],
        word=word_idx[anchor_idx],
    )
    anchors["kind"][: len(distinct_idx)], anchors["key"][: len(distinct_idx)] = (
        kinds[distinct_idx],
        hashes[distinct_idx],
    )
    return anchors


def _is_hit(anchors: np.ndarray) -> np.ndarray:
    """Flag a route's anchors that are ``SETTLED``, or whose key belongs to an indexed block and is not unique."""
    keys = anchors["key"].copy()
    is_settled = anchors["kind"] == SETTLED
    probe_keys = np.sort(keys[~is_settled])
    block_keys = np.sort(keys[anchors["kind"] == BLOCK])
    block_keys = block_keys[run_start_mask(block_keys)]
    matched_keys = block_keys[
        np.searchsorted(probe_keys, block_keys, "right")
        - np.searchsorted(probe_keys, block_keys)
        > 1
    ]
    return is_settled | pc.is_in(keys, pa.array(matched_keys)).to_numpy(
        zero_copy_only=False
    )


def _find_duplicate_spans(
    candidates: DataFrame, window: int, exchange: Exchange
) -> DataFrame:
    """Return each document's maximal ``spans`` of words covered by windows that also occur earlier."""

    def send_extensions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batch.drop_null() for batch in batches):
            extensions, is_repeat = _flag_repeat_occurrences(
                _build_extensions(chunk, window, exchange)
            )
            extensions["kind"][is_repeat] = SETTLED
            extensions["route"][is_repeat] = exchange.route_of(
                extensions["doc"][is_repeat]
            )
            extensions["high"][is_repeat] = extensions["low"][is_repeat] = 0
            yield exchange.pack(extensions, chunk["doc_id"][0].as_py())

    def compare_extensions(route: int, extensions: np.ndarray) -> pa.RecordBatch:
        is_settled = extensions["kind"] == SETTLED
        compared, is_repeat = _flag_repeat_occurrences(extensions.compress(~is_settled))
        repeats = np.concatenate(
            [extensions.compress(is_settled), compared.compress(is_repeat)]
        )
        return send_spans(
            exchange, route, repeats["doc"], repeats["word"], repeats["word"] + window
        )

    packets = sort_deterministically(candidates).mapInArrow(
        send_extensions, PACKET_SCHEMA
    )
    return gather_spans(
        exchange,
        exchange.deliver(packets, EXTENSION_DTYPE, compare_extensions, PACKET_SCHEMA),
    )


def _build_extensions(
    chunk: pa.RecordBatch, window: int, exchange: Exchange
) -> np.ndarray:
    """Fingerprint every complete window that starts within its document's ``spans``."""
    words = WordSpans.of(chunk["text"])
    span_counts, starts, ends = spans_from_arrow(chunk["spans"])
    text_idx = counts_to_segment_ids(span_counts)
    counts = np.maximum(
        np.minimum(ends, words.window_counts(window)[text_idx]) - starts, 0
    )
    text_idx, word_idx = np.repeat(text_idx, counts), concat_ranges(starts, counts)
    high, low = (
        rolling_hashes(words.hashes(seed), window)[words.offsets[text_idx] + word_idx]
        for seed in (1, 2)
    )
    doc_ids = chunk["doc_id"].to_numpy()[text_idx]
    return build_records(
        EXTENSION_DTYPE,
        bucketize_hashes(high, exchange.routes),
        kind=PROBE,
        high=high,
        low=low,
        doc=doc_ids,
        word=word_idx,
    )


def _flag_repeat_occurrences(extensions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the extensions grouped by fingerprint, and a mask of the occurrences after the first in each group.

    If duplicate rows produce the same first occurrence several times, it is returned only once.
    """
    order, is_run_start = _argsort_fingerprints(extensions["high"], extensions["low"])
    is_repeat = _exceeds_run_min(
        is_run_start, extensions["doc"][order], extensions["word"][order]
    )
    keep_mask = is_repeat.copy()
    keep_mask[~is_repeat] = run_start_mask(np.cumsum(is_run_start)[~is_repeat])
    return extensions.take(order[keep_mask]), is_repeat[keep_mask]


def _argsort_fingerprints(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that make equal fingerprints adjacent, and the ``run_start_mask`` in that order."""
    order = np.argsort(high)
    is_run_start = run_start_mask(high[order])
    # Sorting by two keys is much slower, and only needed if some fingerprints differ in just their lower half.
    if (run_start_mask(low[order]) & ~is_run_start).any():
        order = np.lexsort((low, high))
        is_run_start = run_start_mask(high[order], low[order])
    return order, is_run_start


def _exceeds_run_min(is_run_start: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Flag rows that are greater than the minimum row of their run, comparing ``columns`` lexicographically."""
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    exceeds_min = np.zeros(len(is_run_start), bool)
    for column in columns:
        min_candidates = np.where(exceeds_min, np.iinfo(column.dtype).max, column)
        exceeds_min |= column > np.minimum.reduceat(min_candidates, run_starts)[run_ids]
    return exceeds_min


def _remove_word_spans(
    batches: Iterator[pa.RecordBatch], single_spaced: bool
) -> Iterator[pa.RecordBatch]:
    """Remove the word ``spans`` and their trailing whitespace from each text."""
    for chunk in iter_chunks(batches):
        words = WordSpans.of(chunk["text"])
        span_counts, *word_bounds = spans_from_arrow(chunk["spans"])
        text_idx = counts_to_segment_ids(span_counts)
        word_bounds = np.minimum(word_bounds, words.counts[text_idx])
        word_starts = np.append(words.starts, words.texts.offsets[-1])
        byte_bounds = (
            word_starts[words.offsets[text_idx] + word_bounds]
            - words.texts.offsets[text_idx]
        )
        remaining_text = remove_spans(words.texts, span_counts, *byte_bounds).view(
            pa.string()
        )
        if single_spaced:
            remaining_text = pc.binary_join(
                pc.ascii_split_whitespace(pc.ascii_trim_whitespace(remaining_text)), " "
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": sum_segments(
                    word_bounds[1] - word_bounds[0], counts_to_offsets(span_counts)
                ),
                "spans": spans_to_arrow(span_counts, *word_bounds),
                "text": remaining_text,
            }
        )
