"""Tests for the linear-chain CRF against brute-force enumeration, and the quality classifier on held-out documents."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest

from luxfield.llm import queries
from luxfield.llm.crf import LinearChainCRF
from luxfield.llm.quality import (
    drop_low_quality,
    line_quality,
    quality_score,
    train_quality_model,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words, table

LABELS_SCHEMA = "doc_id long, quality int"


def good_lines(rng, count):
    return [
        " ".join(generate_words(rng, rng.randint(8, 30))).capitalize() + "."
        for _ in range(count)
    ]


def bad_lines(rng, count):
    # Synthetic spam.
    return [
        "!! ".join(generate_words(rng, rng.randint(8, 30))).upper()
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    docs = [
        (doc_id, "\n".join((good_lines if doc_id % 3 else bad_lines)(rng, 4)))
        for doc_id in range(150)
    ]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in docs]
    labels += [(None, 1), (1, None), (2, 0), (4, 1), (5, 7), (999, 0)]
    return train_quality_model(
        table(spark, [*docs, docs[0], (None, "x"), (7, None)]),
        table(spark, labels, LABELS_SCHEMA),
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    chain_ids = np.repeat([4, 5, 9], [7, 1, 3])
    crf = LinearChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(11, 3))
    label_sequences = np.array(list(product((0, 1), repeat=11)))
    edges = [(i, j) for i, j in pairwise(range(11)) if chain_ids[i] == chain_ids[j]]
    transition_scores = sum(
        crf.transitions[label_sequences[:, i], label_sequences[:, j]] for i, j in edges
    )
    weights = np.exp(label_sequences @ (features @ crf.weights) + transition_scores)
    posterior = crf.posterior(features, chain_ids)
    assert posterior.of_label_one == pytest.approx(
        weights @ label_sequences / weights.sum()
    )
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(10)
    lines = good_lines(rng, 5) + bad_lines(rng, 4) + good_lines(rng, 3)
    docs_df = table(spark, [(1, "\r\n \n".join(lines))])
    marginals, score = docs_df.select(
        line_quality("text", model), quality_score("text", model)
    ).first()
    assert np.round(marginals).tolist() == [1] * 5 + [0] * 4 + [1] * 3
    assert score == pytest.approx(
        np.average(marginals, weights=[len(line.encode()) for line in lines])
    )


def test_scores_edge_case_and_very_long_texts(spark, model):
    rng = random.Random(11)
    mixed_quality_text = "\n".join(good_lines(rng, 50) * 200 + bad_lines(rng, 50) * 600)
    rows = list(enumerate([*EDGE_CASE_TEXTS, "x" * 3_000_000, mixed_quality_text]))
    scores = dict(
        table(spark, rows).select("doc_id", quality_score("text", model)).collect()
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert [scores[blank_doc_id] for blank_doc_id in range(4)] == [0] * 4
    assert 0.15 < scores[len(rows) - 1] < 0.3


def test_filter_preserves_columns_and_duplicate_rows(spark, model):
    rng = random.Random(12)
    good_text = good_lines(rng, 1)[0]
    bad_text = bad_lines(rng, 1)[0]
    docs_df = table(
        spark,
        [(None, good_text), (1, good_text), (1, good_text), (2, bad_text), (3, None)],
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.orderBy("doc_id").collect()] == [
        None,
        1,
        1,
    ]


def test_empty_training_data_yields_neutral_model(spark):
    untrained_model = train_quality_model(
        table(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert (
        table(spark, [(1, "Some text.")])
        .select(quality_score("text", untrained_model))
        .first()[0]
        == 0.5
    )
    assert drop_low_quality(table(spark, []), untrained_model).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    held_out = (
        queries.quality_classifier(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    training_ids = {
        row.doc_id for row in queries.read_training_labels(spark, sample_dir).collect()
    }
    assert len(held_out) > 50 and not training_ids & {row.doc_id for row in held_out}
    assert np.mean([row.predicted == row.quality for row in held_out]) >= 0.95
