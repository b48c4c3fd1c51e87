"""Tests for byte-level deduplication against brute-force substring counts, and for merging sorted runs."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from luxfield.llm import queries, suffix_dedup
from luxfield.llm.sorted_runs import front_code, front_decode, merge_runs
from luxfield.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import generate_overlapping_docs, generate_words, table


def reference_dedup_bytes(rows, min_length):
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    window_hashes = {
        doc_id: [
            hash(data[start : start + min_length])
            for start in range(len(data) - min_length + 1)
        ]
        for doc_id, data in texts.items()
    }
    counts = Counter(
        window_hash
        for doc_hashes in window_hashes.values()
        for window_hash in doc_hashes
    )
    results_by_id = {}
    for doc_id, data in texts.items():
        repeat_mask = bytearray(len(data))
        for start, window_hash in enumerate(window_hashes[doc_id]):
            if counts[window_hash] > 1:
                repeat_mask[start : start + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        results_by_id[doc_id] = (
            len(data),
            spans,
            bytes(byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat),
        )
    return results_by_id


def results(docs_df, *args):
    rows = remove_repeated_bytes(docs_df, *args).collect()
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    }


@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from([b"a", b"b", b"\0", b"a" * 20])).map(b"".join)
        ),
        max_size=9,
    )
)
def test_loser_tree_yields_sorted_strings_and_lcp_lengths(runs):
    decoded_runs = [front_decode(*front_code(sorted(run)), sorted(run)) for run in runs]
    strings = sorted(string for run in runs for string in run)
    lcp_lengths = [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]
    assert list(merge_runs(decoded_runs)) == list(zip(strings, lcp_lengths, strings))


@pytest.mark.parametrize(("length", "passage_words"), [(400, 45), (60, 8), (8, 4)])
def test_matches_brute_force(spark, length, passage_words):
    rows = generate_overlapping_docs(length, 150, passage_words)
    assert results(table(spark, rows, partitions=10), length) == reference_dedup_bytes(
        rows, length
    )


def test_minimum_match_length_is_400_bytes(spark):
    rng, texts = random.Random(3), []
    for passage_length in (399, 400) * 40:
        passage = rng.randbytes(200).hex()[:passage_length]
        texts += [
            f"{rng.randbytes(rng.randrange(200)).hex()}{delimiter}{passage}{delimiter}"
            for delimiter in "<>"
        ]
    actual = results(table(spark, list(enumerate(texts)), partitions=8))
    assert [
        n_bytes - len(retained_bytes)
        for _, (n_bytes, _, retained_bytes) in sorted(actual.items())
    ] == [0, 0, 400, 400] * 40


def test_multilevel_merge_matches_brute_force(spark):
    rows = generate_overlapping_docs(1, 150, 45)
    assert results(table(spark, rows, partitions=10), 400, 2) == reference_dedup_bytes(
        rows, 400
    )


def test_frequent_passage_triggers_skew_handling_and_matches_brute_force(
    spark, monkeypatch
):
    rng = random.Random(4)
    captured_ranges = []
    choose_ranges = suffix_dedup._choose_ranges
    boilerplate = " ".join(generate_words(rng, 38))
    suffixes = [" ".join(generate_words(rng, 15)) for _ in range(300)]
    rows = [
        (doc_id, f"{rng.random()} {boilerplate} {rng.choice(suffixes)}")
        for doc_id in range(400)
    ]
    monkeypatch.setattr(suffix_dedup, "route_count", lambda *_: 12)
    monkeypatch.setattr(
        suffix_dedup,
        "_choose_ranges",
        lambda *args: captured_ranges.append(choose_ranges(*args))
        or captured_ranges[0],
    )
    assert results(table(spark, rows)) == reference_dedup_bytes(rows, 400)
    assert captured_ranges[0].crowded


def test_very_long_texts_are_not_truncated(spark):
    text = random.Random(5).randbytes(1_500_000).hex()
    actual = results(
        table(
            spark,
            [
                (1, text),
                (2, text[-450:]),
                (3, "z" * 200_000),
                (4, "y" * 400),
                (5, "w" * 401),
            ],
        )
    )
    spans_by_id = {doc_id: spans for doc_id, (_, spans, _) in actual.items()}
    assert spans_by_id == {
        1: [(2_999_550, 3_000_000)],
        2: [(0, 450)],
        3: [(0, 200_000)],
        4: [],
        5: [(0, 401)],
    }


def test_null_and_duplicate_ids(spark):
    rows = [
        (None, "the same words"),
        (1, "the same words"),
        (2, "repeated row"),
        (2, "repeated row"),
        (2, "short"),
    ]
    actual = remove_repeated_bytes(table(spark, rows), 10).orderBy("doc_id").collect()
    assert [bytes(row.kept) for row in actual] == [
        b"the same words",
        b"the same words",
        b"",
        b"",
        b"",
    ]


def test_empty_table(spark):
    assert results(table(spark, [])) == {}


def test_query_on_sample_data(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in reference_dedup_bytes(
            rows, 400
        ).items()
    }
    assert (
        set(map(tuple, queries.suffix_array_dedup(spark, sample_dir).collect()))
        == expected
    )
