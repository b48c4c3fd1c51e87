"""Score document quality by labelling each line as good or bad.

A conditional random field classifies each line from its own shape features and those of the adjacent lines, and
favours runs of the same label. A document's score is the length-weighted mean probability that its lines are good,
which is the expected fraction of good text. Scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from luxfield.llm.arrays import (
    mix64,
    counts_to_segment_ids,
    concat_ranges,
    run_start_mask,
    sum_segments,
)
from luxfield.llm.crf import LinearChainCRF
from luxfield.llm.texts import (
    WordSpans,
    iter_chunks,
    select_id_and_text,
    to_list_array,
    iter_text_slices,
)
from luxfield.session import configure

MIN_QUALITY_SCORE = 0.3

# Character classes whose fraction of a line is a feature: uppercase, digits, prose punctuation, other symbols.
PROSE_PUNCTUATION = ".,;:?'\"()-"
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    PROSE_PUNCTUATION,
    "".join(symbol for symbol in string.punctuation if symbol not in PROSE_PUNCTUATION),
)
CHARACTER_CLASS_MASKS = [
    bytes(chr(byte) in char_class for byte in range(256))
    for char_class in CHARACTER_CLASSES
]
NON_LINE_BREAK_MASK = bytes(chr(byte) not in "\r\n" for byte in range(256))
NUM_SHAPE_FEATURES = len(CHARACTER_CLASSES) + 7


class LineFeatures(NamedTuple):
    """The text index, byte length and shape features of each non-blank line."""

    text: np.ndarray
    lengths: np.ndarray
    shapes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> LineFeatures:
        """Extract line features from a column of complete texts."""
        lines = WordSpans.of(column, NON_LINE_BREAK_MASK)
        words = WordSpans.of(column)
        offsets = np.append(
            np.searchsorted(words.starts, lines.starts), len(words.starts)
        )
        text_ids = counts_to_segment_ids(lines.counts)
        lengths = lines.ends - lines.starts
        word_counts = np.diff(offsets)
        word_lengths = words.ends - words.starts
        hashes = words.hashes()
        inv_word_counts = 1 / np.maximum(word_counts, 1)

        line_word_keys = np.sort(
            counts_to_segment_ids(word_counts).astype(np.uint64) << 32 | hashes >> 32
        )
        data = np.frombuffer(lines.texts.data, np.uint8)
        class_counts = (
            np.add.reduceat(lines.texts.classes(mask), lines.starts, dtype=np.int32)
            for mask in CHARACTER_CLASS_MASKS
        )
        line_hashes = sum_segments(hashes.view(np.int64), offsets).view(
            np.uint64
        ) + mix64(text_ids)
        _, group_ids, group_sizes = np.unique(
            line_hashes, return_inverse=True, return_counts=True
        )
        shapes = [
            *(np.sqrt(count / lengths) for count in class_counts),
            np.minimum(np.log1p(word_counts) / 4, 1.5),
            np.minimum(sum_segments(word_lengths, offsets) * inv_word_counts / 10, 2),
            sum_segments(word_lengths <= 3, offsets) * inv_word_counts,
            1 - sum_segments(run_start_mask(line_word_keys), offsets) * inv_word_counts,
            1 - 1 / group_sizes[group_ids],
            np.isin(data[lines.starts], list(string.ascii_lowercase.encode())),
            np.isin(data[lines.ends - 1], list(b'.?!"')),
        ]
        has_words = word_counts > 0
        return cls(
            text_ids[has_words], lengths[has_words], np.stack(shapes, axis=1)[has_words]
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_docs: int = 4000, max_lines: int = 60_000
) -> LinearChainCRF:
    """Train a CRF on ``labels`` (``doc_id``, ``quality``), with each line inheriting its document's label.

    Documents are sampled by a hash of their id, up to ``max_docs`` documents and ``max_lines`` lines. Labels that
    are null, not 0 or 1, or conflicting are ignored. If none remain, the model predicts 0.5 for every line.
    """
    docs = select_id_and_text(docs)
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    valid_labels = mean_labels.filter(col("label").isin(0, 1)).join(
        docs, "doc_id", "left_semi"
    )
    sample = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_docs)

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            lines = LineFeatures.of(chunk["text"])
            shapes = to_list_array(
                lines.shapes.ravel(),
                NUM_SHAPE_FEATURES * np.arange(len(lines.text) + 1),
            )
            columns = {
                name: chunk[name].take(lines.text) for name in ("doc_id", "label")
            }
            yield pa.record_batch(
                {
                    **columns,
                    "line": concat_ranges(0, np.bincount(lines.text)),
                    "shape": shapes,
                }
            )

    labelled = (
        docs.join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    features = labelled.mapInArrow(
        extract_features, "doc_id long, label double, line long, shape array<double>"
    )
    lines = (
        features.orderBy(xxhash64("doc_id"), "doc_id", "line")
        .limit(max_lines)
        .toArrow()
    )
    shapes = (
        lines["shape"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_SHAPE_FEATURES)
    )
    # Put two documents in each sequence. Without label transitions, the model could not label part of a document.
    sequence_ids = np.cumsum(run_start_mask(lines["doc_id"].to_numpy())) // 2
    return LinearChainCRF.fit(
        _build_features(shapes, sequence_ids),
        sequence_ids,
        lines["label"].to_numpy().astype(np.int64),
    )


def quality_score(text: Column | str, model: LinearChainCRF) -> Column:
    """Return the expected fraction of good text, from 0 to 1. A null, empty or blank text scores 0."""

    def score_texts(column: pa.Array) -> np.ndarray:
        lines, probs = _score_lines(column, model)
        good_bytes, total_bytes = (
            np.bincount(lines.text, lines.lengths * weight, len(column))
            for weight in (probs, 1)
        )
        return np.clip(good_bytes / np.maximum(total_bytes, 1), 0, 1)

    @arrow_udf("double")
    def quality_score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [[], *(score_texts(texts[chunk]) for chunk in iter_text_slices(texts))]
            )
        )

    return quality_score_udf(text)


def line_quality(text: Column | str, model: LinearChainCRF) -> Column:
    """Return the probability that each non-blank line is good, in order. A null text yields an empty array."""

    @arrow_udf("array<double>")
    def line_quality_udf(texts: pa.Array) -> pa.Array:
        lines, probs = _score_lines(texts, model)
        return to_list_array(
            probs, np.searchsorted(lines.text, np.arange(len(texts) + 1))
        )

    return line_quality_udf(text)


def drop_low_quality(
    docs: DataFrame, model: LinearChainCRF, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``min_score``, with all columns. Rows are scored independently."""
    configure(docs.sparkSession)
    return docs.filter(quality_score("text", model) >= min_score)


def _score_lines(
    column: pa.Array, model: LinearChainCRF
) -> tuple[LineFeatures, np.ndarray]:
    lines = LineFeatures.of(column)
    return (
        lines,
        model.posterior(
            _build_features(lines.shapes, lines.text), lines.text
        ).of_label_one,
    )


def _build_features(shapes: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
    """Combine each line's shape features with word-count-weighted features of the line and its two neighbours."""
    base = np.hstack([np.ones((len(shapes), 1)), shapes])
    weighted = base * shapes[:, len(CHARACTER_CLASSES), None]
    has_prev = ~run_start_mask(sequence_ids)[:, None]
    return np.hstack(
        [
            base,
            weighted,
            np.roll(weighted, 1, axis=0) * has_prev,
            np.roll(weighted * has_prev, -1, axis=0),
        ]
    )
