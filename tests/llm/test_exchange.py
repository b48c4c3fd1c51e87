"""Tests for packed shuffles and the underlying array helpers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from luxfield.llm.arrays import rolling_hashes
from luxfield.llm.exchange import PACKET_SCHEMA, Exchange, build_records
from luxfield.llm.spans import merge_spans
from luxfield.llm.texts import WordSpans, iter_text_slices
from tests.llm.corpora import split_words

NUMBERED_RECORD_DTYPE = np.dtype([("route", "<u4"), ("number", "<i8")])
TEXTS = st.lists(st.none() | st.text("ab \n\x00é ", max_size=40), max_size=6)


@pytest.mark.parametrize("fan_out", [100, 4])
def test_direct_and_relayed_shuffles_route_all_records(spark, fan_out):
    exchange = Exchange(37, fan_out)
    record_dtype = NUMBERED_RECORD_DTYPE

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            packets = exchange.pack(
                build_records(record_dtype, ids % 37, number=ids), ids[0]
            )
            assert len(packets) <= fan_out
            yield packets

    def build_route_batch(route, records):
        return pa.record_batch(
            {"route": [route], "numbers": [np.sort(records["number"])]}
        )

    packets_df = spark.range(1000, numPartitions=5).mapInArrow(
        pack_batches, PACKET_SCHEMA
    )
    actual = exchange.deliver(
        packets_df, record_dtype, build_route_batch, "route long, numbers array<long>"
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (route, list(range(route, 1000, 37))) for route in range(37)
    ]


@given(TEXTS)
def test_word_spans_respect_text_boundaries_and_hash_without_collisions(texts):
    words = WordSpans.of(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert [
        words.texts.data[start:end].decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    for width in (1, 3):
        windows = list(zip(*(expected[offset:] for offset in range(width))))
        hashes = rolling_hashes(words.hashes(), width).tolist()
        assert (
            len(set(zip(windows, hashes, strict=True)))
            == len(set(windows))
            == len(set(hashes))
        )


@given(st.lists(st.tuples(st.integers(-1, 1), st.integers(0, 30), st.integers(1, 6))))
def test_merges_overlapping_and_adjacent_spans(spans):
    doc_ids, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    covered = {
        (doc_id, pos)
        for doc_id, start, length in spans
        for pos in range(start, start + length)
    }
    merged = list(zip(*merge_spans(doc_ids, starts, starts + lengths)))
    assert [
        (doc_id, pos) for doc_id, start, end in merged for pos in range(start, end)
    ] == sorted(covered)
    assert all((doc_id, end) not in covered for doc_id, _, end in merged)


def test_slices_do_not_split_texts():
    texts = pa.array(["aaaa", None, "bb", "c" * 50, "d", ""])
    assert [
        texts[row_slice].to_pylist() for row_slice in iter_text_slices(texts, 5)
    ] == [["aaaa", None, "bb"], ["c" * 50], ["d", ""]]
