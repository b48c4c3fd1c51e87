"""Tests for near-duplicate clustering, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from luxfield.llm import queries
from luxfield.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    build_parity_sketch,
    build_shingle_sets,
    find_near_duplicate_groups,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, table, split_words
from tests.support import connect_duckdb


def cluster_by_brute_force(rows, similarity=Similarity()):
    shingles = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + similarity.words]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(groups[doc_id])) for doc_id in shingles
    )


def generate_near_duplicates(seed, num_base_texts, num_variants):
    """Generate texts of varying length, each with edited variants above and below the similarity threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(num_base_texts):
        variants = [
            generate_words(
                rng, rng.choice([1, 4, 6, 9, 14, 33, 36, 62, 68, 120, 135, 260])
            )
        ]
        for _ in range(num_variants):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, len(words) // 40)):
                words[rng.randrange(len(words))] = generate_words(rng, 1)[0]
            variants.append(
                words[rng.randint(0, len(words) // 6) :]
                + generate_words(rng, rng.randint(0, 1 + len(words) // 6))
            )
        texts += map(" ".join, variants)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        texts[0].upper(),
        "Mixed CASE é",
        "mixed\ncase é",
        "mixed case É",
    ]
    return list(zip(rng.sample(range(-100, 10**12), len(texts)), texts))


def results(docs_df, *args):
    return sorted(map(tuple, find_near_duplicate_groups(docs_df, *args).collect()))


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(2, 50)])
def test_matches_brute_force(spark, similarity):
    rows = generate_near_duplicates(similarity.percent, 60, 6)
    assert results(table(spark, rows), similarity) == cluster_by_brute_force(
        rows, similarity
    )


def test_finds_all_matches_when_candidate_group_exceeds_tile_size(spark):
    rng = random.Random(6)
    template = generate_words(rng, 84)
    # All documents share a template, but only those with the same suffix match, giving one large group and many pairs.
    suffixes = [generate_words(rng, 11, vocabulary=10**6) for _ in range(40)]
    rows = list(
        enumerate(
            " ".join(template + suffix) for suffix in suffixes * 2 + suffixes[-1:] * 40
        )
    )
    expected = cluster_by_brute_force(rows)
    assert len({group_id for _, _, group_id in expected}) == 40
    assert results(table(spark, rows), Similarity(), 3000) == expected


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    short_words = [f"s{i}" for i in range(104)]
    long_words = [f"w{i}" for i in range(300_004)]
    word_lists = [
        short_words,
        short_words[:84],
        short_words[21:],
        long_words,
        long_words[:240_004],
        long_words[60_001:],
    ]
    actual = results(table(spark, list(enumerate(map(" ".join, word_lists)))))
    assert actual == [
        (0, 100, 0),
        (1, 80, 0),
        (2, 79, 2),
        (3, 300_000, 3),
        (4, 240_000, 3),
        (5, 239_999, 5),
    ]


@given(st.sets(st.integers(0, 200)), st.sets(st.integers(0, 200)), st.integers(1, 4))
def test_sketch_distance_never_exceeds_symmetric_difference(left, right, width):
    shingles, offsets = build_shingle_sets(
        pa.array([" ".join(map(str, numbers)) for numbers in (left, right)]), 1
    )
    sketches = [
        build_parity_sketch(doc_shingles, width)
        for doc_shingles in np.split(shingles, offsets[1:-1])
    ]
    assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= len(left ^ right)


def test_dedup_preserves_columns_and_null_id_rows(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "A B C"),
        (2, "d e"),
        (3, "d e"),
        (4, None),
        (5, ""),
    ]
    docs_df = table(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        1,
        1,
        4,
        5,
    ]


def test_empty_table(spark):
    assert results(table(spark, [])) == []


def test_query_on_sample_data(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = sorted(map(tuple, queries.jaccard_join(spark, sample_dir).collect()))
    assert (
        actual
        == cluster_by_brute_force(rows)
        == sorted(connect_duckdb(sample_dir).sql(queries.JACCARD_JOIN_SQL).fetchall())
    )
