"""Document batches stored as flat byte arrays for vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from luxfield.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    find_runs,
)
from luxfield.session import configure

# Bytes of text a task processes at once. Its working arrays use about twenty times as much memory.
CHUNK_BYTES = 2 << 20

WHITE_SPACE = " \t\n\x0b\x0c\r"
NON_WHITE_SPACE_MASK = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid collisions with internal columns. Null text becomes empty."""
    configure(docs.sparkSession)
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def sort_deterministically(docs: DataFrame) -> DataFrame:
    """Sort within partitions so that a retried task produces the same chunks and output rows."""
    return docs.sortWithinPartitions("doc_id", "text")


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def iter_text_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield column slices of roughly ``chunk_bytes`` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, count in zip(*find_runs(counts_to_offsets(lengths)[:-1] // chunk_bytes)):
        yield slice(start, start + count)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with roughly ``chunk_bytes`` bytes of ``text`` each."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class TextBuffer(NamedTuple):
    """Byte strings concatenated in ``data``, which is padded so that eight bytes can be read from any position."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Build a buffer from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            b"".join([memoryview(data or b"")[offsets[0] : offsets[-1]], bytes(8)]),
            offsets - offsets[0],
        )

    def octets(self) -> np.ndarray:
        """Return a view of the eight bytes starting at each position as a little-endian integer."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def classes(self, lookup_table: bytes) -> np.ndarray:
        """Map every byte to its entry in ``lookup_table``."""
        return np.frombuffer(
            self.data.translate(lookup_table), np.uint8, self.offsets[-1]
        )

    def cut_at(self, offsets: np.ndarray) -> pa.Array:
        """Return a binary array of the bytes between consecutive offsets."""
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class WordSpans(NamedTuple):
    """Byte ranges of the words in ``texts``. The words of text ``i`` start at index ``offsets[i]``."""

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, column: pa.Array, word_byte_mask: bytes = NON_WHITE_SPACE_MASK
    ) -> WordSpans:
        """Split texts into words: maximal runs of bytes whose entry in ``word_byte_mask`` is 1."""
        texts = TextBuffer.of(column)
        in_word = np.pad(texts.classes(word_byte_mask).view(bool), 1)
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word[1:] ^ continues_word)
        ends = np.flatnonzero(in_word[:-1] ^ continues_word)
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of sliding windows of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each whole word. Different seeds give independent hashes."""
        octets = self.texts.octets()
        lengths = self.ends - self.starts

        def hash_octets(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            return mix64(
                (octets[starts] << excess_bits)
                + (remaining + (seed << 32)).view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_octets(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = long_word_idx[counts_to_segment_ids(tail_counts)]
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_hashes = hash_octets(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        hashes[long_word_idx] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_counts)[:-1]
        )
        return hashes
