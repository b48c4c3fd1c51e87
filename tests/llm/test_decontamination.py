"""Tests for benchmark contamination detection, using synthetic benchmark items."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from luxfield.llm import queries
from luxfield.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from luxfield.llm.simhash import TILE_SIZE, HammingIndex, window_fingerprints
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, table

ITEMS_SCHEMA = "item_id long, text string"


def collect_contamination(spark, texts, items, **kwargs):
    matches_df = find_contamination(
        table(spark, list(enumerate(texts))),
        table(spark, list(enumerate(items)), ITEMS_SCHEMA),
        **kwargs,
    )
    return sorted(map(tuple, matches_df.collect()))


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, i % 13, replace=False))
        for i in range(3000)
    ]
    probes = fingerprints[rng.integers(0, 200, 3000)] ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex.of(fingerprints, radius).search(probes))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize("widths", [[1, 12, 255], [700]])
def test_window_fingerprints_match_bitwise_majority(widths):
    features = np.random.default_rng(1).integers(0, 2**64, TILE_SIZE + 900, np.uint64)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    tiles = list(window_fingerprints(features, widths))
    for width in widths:
        bit_counts = np.lib.stride_tricks.sliding_window_view(bits, width, axis=0).sum(
            axis=2
        )
        fingerprints = np.concatenate(
            [tile for window_width, _, tile in tiles if window_width == width]
        )
        assert (
            fingerprints == np.packbits(2 * bit_counts > width).view(np.uint64)
        ).all()


@pytest.mark.parametrize("block_bytes", [1 << 20, 8000])
def test_detects_verbatim_items_of_any_length(spark, block_bytes):
    rng = random.Random(13)
    items = [
        generate_words(rng, length, vocabulary=10**7) for length in [*range(1, 60), 400]
    ]
    texts = [
        " ".join(
            generate_words(rng, i % 3 * 20) + item + generate_words(rng, i % 2 * 30)
        )
        for i, item in enumerate(items)
    ]
    expected = [(i, i, i % 3 * 20, 1.0) for i in range(len(items))]
    clean_texts = [" ".join(generate_words(rng, 300)) for _ in range(20)]
    items = [*map(" ".join, items), None, "", "?!"]
    assert (
        collect_contamination(
            spark,
            [*texts, *clean_texts, *EDGE_CASE_TEXTS],
            items,
            block_bytes=block_bytes,
        )
        == expected
    )


def test_detects_lightly_edited_items_but_not_fragments(spark):
    rng = random.Random(14)
    item = generate_words(rng, 80)
    filler = generate_words(rng, 400_000)
    with_substitution = item[:40] + ["changed"] + item[41:]
    with_insertion = item[:40] + ["added"] + item[40:]
    positives = [
        ", ".join(item).upper().split(),
        with_substitution,
        with_insertion,
        item[:72],
    ]
    negatives = [item[:45], rng.sample(item, 80)]
    texts = [
        " ".join(filler[:50] + words + filler[50:90]) for words in positives + negatives
    ] + [" ".join(filler + item)]
    matches = collect_contamination(spark, texts, [" ".join(item)])
    exact_match_flags = [
        (doc_id, similarity == 1) for doc_id, _, _, similarity in matches
    ]
    assert exact_match_flags == [
        (0, True),
        (1, False),
        (2, False),
        (3, False),
        (6, True),
    ]


def test_does_not_match_across_document_boundaries(spark):
    words = generate_words(random.Random(15), 40)
    docs_df = spark.createDataFrame(
        [(1, " ".join(words[:20])), (2, " ".join(words[20:]))],
        "doc_id long, text string",
    )
    assert find_contamination(
        docs_df.coalesce(1), table(spark, [(1, " ".join(words))], ITEMS_SCHEMA)
    ).isEmpty()


def test_flag_and_drop_handle_null_ids_and_duplicates(spark):
    item = "what is the boiling point of water"
    docs_df = table(
        spark,
        [
            (None, item),
            (1, f"{item}? {item}"),
            (1, f"{item}? {item}"),
            (2, None),
            (3, "water"),
        ],
    )
    items_df = table(
        spark, [(7, item), (7, item), (8, item), (None, item)], ITEMS_SCHEMA
    )
    flags = list(
        map(tuple, flag_contaminated(docs_df, items_df).orderBy("doc_id").collect())
    )
    expected_contaminated = [(doc_id, True, [7, 8], 1.0) for doc_id in (None, 1, 1)]
    assert flags == expected_contaminated + [(2, False, [], 0.0), (3, False, [], 0.0)]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [2, 3]


def test_empty_tables(spark):
    assert (
        collect_contamination(spark, [], ["an item"])
        == collect_contamination(spark, ["a text"], [])
        == []
    )


def test_query_matches_substring_search_on_sample_data(spark, sample_dir):
    def read_normalized_texts(table_name):
        rows = queries.read_table(spark, sample_dir, table_name).collect()
        return {row[0]: re.sub(r"[\W_]+", " ", f" {row.text.lower()} ") for row in rows}

    items = read_normalized_texts("benchmark")
    docs = read_normalized_texts("documents")
    expected = {
        doc_id: [item_id for item_id, item in items.items() if item in text]
        for doc_id, text in docs.items()
    }
    assert any(expected.values())
    actual = queries.benchmark_decontamination(spark, sample_dir).collect()
    assert {row.doc_id: row.item_ids for row in actual} == expected
