"""Detect documents that contain exact or near-duplicate copies of benchmark items.

Each document is scanned with item-sized sliding windows, fingerprinted by a SimHash of their word bigrams. Item
lengths are rounded down to a geometric series of widths, and each item is indexed by all its windows of the two
closest widths, so any copy lines up exactly with one of them. A window within the Hamming radius of an indexed
window is a candidate, which is confirmed if the surrounding text contains enough of the item's shingles verbatim.

The index covers a size-bounded block of items that is sent to every task, so documents are never shuffled.
Larger benchmarks require one pass over the documents per block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from luxfield.llm.arrays import mix64, rolling_hashes
from luxfield.llm.simhash import HammingIndex, window_fingerprints
from luxfield.llm.texts import (
    WordSpans,
    iter_chunks,
    select_id_and_text,
    count_text_bytes,
)
from luxfield.session import IterationCheckpoint

BLOCK_BYTES = 1 << 20

# Words are runs of ASCII alphanumerics and non-ASCII bytes, so ASCII punctuation does not affect matching.
WORD_BYTE_MASK = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))

MATCH_SCHEMA = "doc_id long, item_id long, first_word long, similarity double"


class ContaminationCriteria(NamedTuple):
    """Match criteria: shingle size in ``words``, minimum containment ``similarity`` and SimHash Hamming ``radius``.

    Shingles are weighted by byte length, since longer words are rarer and therefore stronger evidence.
    """

    words: int = 5
    similarity: float = 0.8
    radius: int = 7


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching document and item, with the best match's ``first_word`` and ``similarity``.

    Matching ignores case and ASCII punctuation. Exact copies are always found; edited copies need at least one
    window within the Hamming radius. Items shorter than a shingle must match in full. Ties go to the earliest match.

    Documents and items whose text is null or has no words never match, and other columns are ignored. Rows are
    processed independently: null ids are preserved, and duplicate documents produce duplicate rows.
    """
    docs = select_id_and_text(docs)
    items_df = benchmark.select(
        col("item_id").cast("long").alias("item_id"), "text"
    ).dropna(subset="text")
    num_blocks = count_text_bytes(items_df) // block_bytes + 1

    def search_block(block_idx: int) -> DataFrame:
        block = (
            items_df.filter(
                pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
            )
            .distinct()
            .toArrow()
        )
        item_ids = block["item_id"].combine_chunks()
        texts = block["text"].combine_chunks()

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = _BenchmarkIndex(texts, criteria)
            for chunk in iter_chunks(batches):
                if matches := index.matches(_tokenize_words(chunk["text"])):
                    doc_indices, item_indices, first_words, similarities = map(
                        list, zip(*matches)
                    )
                    id_columns = {
                        "doc_id": chunk["doc_id"].take(doc_indices),
                        "item_id": item_ids.take(item_indices),
                    }
                    yield pa.record_batch(
                        {
                            **id_columns,
                            "first_word": first_words,
                            "similarity": similarities,
                        }
                    )

        return docs.mapInArrow(search_batches, MATCH_SCHEMA)

    # Checkpoint each pass before collecting the next block, so only one block is in memory at a time.
    checkpoint = IterationCheckpoint()
    matches_df = checkpoint.replace(search_block(0))
    for block_idx in range(1, num_blocks):
        matches_df = checkpoint.replace(matches_df.unionByName(search_block(block_idx)))
    return matches_df


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matching ``item_ids`` and highest ``similarity``.

    Rows with the same id, including null, get the same result.
    """
    aggregations = sort_array(collect_set("item_id")).alias("item_ids"), F.max(
        "similarity"
    ).alias("similarity")
    contaminated_df = (
        find_contamination(docs, benchmark, criteria)
        .groupBy(col("doc_id").alias("leaking"))
        .agg(*aggregations)
    )
    return (
        docs.select("doc_id")
        .join(contaminated_df, col("doc_id").eqNullSafe(col("leaking")), "left")
        .select(
            "doc_id",
            isnotnull("similarity").alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("similarity", lit(0.0)).alias("similarity"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    contaminated_df = find_contamination(docs, benchmark, criteria).select("doc_id")
    return docs.join(
        contaminated_df,
        docs["doc_id"].eqNullSafe(contaminated_df["doc_id"]),
        "left_anti",
    )


def _tokenize_words(column: pa.Array) -> WordSpans:
    return WordSpans.of(pc.utf8_lower(column), WORD_BYTE_MASK)


def _select_window_widths(num_words: int) -> list[int]:
    """Return the two largest widths up to ``num_words`` (one for short items) from a series growing by about 25%."""
    widths, width = [], 1
    while width <= num_words:
        widths.append(width)
        width += max(1, width // 4)
    return widths[-2:] if num_words > 8 else widths[-1:]


def _iter_fingerprints(
    hashes: np.ndarray, widths: Collection[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``window_fingerprints`` over bigrams, with widths in words. Single-word windows use the word's hash."""
    if 1 in widths:
        yield 1, 0, hashes
    if bigram_counts := [width - 1 for width in widths if width > 1]:
        for num_bigrams, start, fingerprints in window_fingerprints(
            mix64(rolling_hashes(hashes, 2)), bigram_counts
        ):
            yield num_bigrams + 1, start, fingerprints


def _build_shingles(
    words: WordSpans, start: int, end: int, shingle_size: int
) -> list[bytes]:
    spans = zip(words.starts[start:end].tolist(), words.ends[start:end].tolist())
    tokens = [words.texts.data[byte_start:byte_end] for byte_start, byte_end in spans]
    return [
        b" ".join(tokens[i : i + shingle_size])
        for i in range(len(tokens) - shingle_size + 1)
    ]


class _BenchmarkIndex:
    """An index of window fingerprints for a block of benchmark items, keyed by window width."""

    def __init__(self, texts: pa.Array, criteria: ContaminationCriteria):
        self.leak = criteria
        self.items = _tokenize_words(texts)
        windows = defaultdict(dict)
        for item_idx, hashes in enumerate(
            np.split(self.items.hashes(), self.items.offsets[1:-1])
        ):
            for width, start, fingerprints in _iter_fingerprints(
                hashes, _select_window_widths(len(hashes))
            ):
                for offset, fingerprint in enumerate(fingerprints.tolist(), start):
                    windows[width].setdefault((fingerprint, item_idx), offset)
        self.by_width = {}
        for width, offsets in windows.items():
            fingerprints, item_indices = zip(*offsets)
            index = HammingIndex.of(np.array(fingerprints, np.uint64), criteria.radius)
            self.by_width[width] = (
                index,
                np.array(item_indices),
                np.array(list(offsets.values())),
            )

    def matches(self, words: WordSpans) -> list[tuple[int, int, int, float]]:
        """Return ``(doc_idx, item_idx, first_word, similarity)`` for the best match of each document-item pair."""
        best_matches = defaultdict(lambda: (0, 0.0))
        for doc_idx, item_idx, start in sorted(self._candidates(words)):
            if best_matches[doc_idx, item_idx][1] < 1:
                best_matches[doc_idx, item_idx] = max(
                    best_matches[doc_idx, item_idx],
                    self._verify(words, doc_idx, item_idx, start),
                    key=itemgetter(1),
                )
        return [
            (*pair, *match)
            for pair, match in best_matches.items()
            if match[1] >= self.leak.similarity
        ]

    def _candidates(self, words: WordSpans) -> set[tuple[int, int, int]]:
        """Return the document index, item index and implied start word for each window within the Hamming radius."""
        candidates = set()
        for width, start, fingerprints in _iter_fingerprints(
            words.hashes(), self.by_width
        ):
            index, item_indices, offsets = self.by_width[width]
            windows, entries = index.search(fingerprints)
            if len(windows):
                doc_indices = (
                    np.searchsorted(
                        words.offsets, start + windows + width // 2, "right"
                    )
                    - 1
                )
                candidates.update(
                    zip(
                        doc_indices.tolist(),
                        item_indices[entries].tolist(),
                        (start + windows - offsets[entries]).tolist(),
                    )
                )
        return candidates

    def _verify(
        self, words: WordSpans, doc_idx: int, item_idx: int, candidate_start: int
    ) -> tuple[int, float]:
        """Return the word offset of the first matching shingle and the item's weighted shingle containment.

        The candidate window is padded to allow for inserted words.
        """
        start, end = self.items.offsets[item_idx : item_idx + 2].tolist()
        item_length = end - start
        shingle_size = min(self.leak.words, end - start)
        item_shingles = set(_build_shingles(self.items, start, end, shingle_size))
        start, end = np.clip(
            [
                candidate_start - item_length // 4,
                candidate_start + item_length + item_length // 4,
            ],
            *words.offsets[doc_idx : doc_idx + 2],
        )
        window_shingles = _build_shingles(words, start, end, shingle_size)
        match_offset = next(
            (
                i
                for i, shingle in enumerate(window_shingles)
                if shingle in item_shingles
            ),
            0,
        )
        containment = sum(map(len, item_shingles.intersection(window_shingles))) / sum(
            map(len, item_shingles)
        )
        return int(start - words.offsets[doc_idx]) + match_offset, containment
