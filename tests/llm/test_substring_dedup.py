"""Tests for passage deduplication, checked against a brute-force sliding-window search."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, regexp_replace, sha2, trim

from luxfield.llm import queries
from luxfield.llm.exchange import build_records
from luxfield.llm.substring_dedup import (
    EXTENSION_DTYPE,
    _flag_repeat_occurrences,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_overlapping_docs,
    generate_words,
    table,
    split_words,
)
from tests.support import connect_duckdb, collect_tuples


def reference_dedup_words(rows, window):
    seen, results_by_id = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = " ".join(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        results_by_id[doc_id] = (
            len(words),
            len(removed),
            [word for i, word in enumerate(words) if i not in removed],
        )
    return results_by_id


def results(docs_df, window=20):
    rows = remove_repeated_passages(docs_df, window).collect()
    return {
        row.doc_id: (row.n_words, row.n_removed, split_words(row.text)) for row in rows
    }


@pytest.mark.parametrize("window", [20, 7, 1])
def test_matches_brute_force(spark, window):
    rows = generate_overlapping_docs(window, 120, 20)
    assert results(table(spark, rows, partitions=12), window) == reference_dedup_words(
        rows, window
    )


def test_minimum_match_length_is_20_words_at_every_offset(spark):
    rng, texts = random.Random(1), []
    for passage_length in (19, 20):
        for first_offset in range(11):
            for second_offset in range(11):
                passage = generate_words(rng, passage_length)
                texts += [
                    " ".join(["x"] * first_offset + passage),
                    " ".join(["y"] * second_offset + passage),
                ]
    removed_counts = [
        count
        for _, (_, count, _) in sorted(
            results(table(spark, list(enumerate(texts)), partitions=8)).items()
        )
    ]
    assert removed_counts == [0, 0] * 121 + [0, 20] * 121


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    docs_df = table(spark, [(1, "a b c d"), (2, " x\n\na b\tc d  y\nb c d")])
    deduped_row = remove_repeated_passages(docs_df, 3).filter("doc_id = 2").first()
    assert ([tuple(span) for span in deduped_row.spans], deduped_row.text) == (
        [(1, 5), (6, 9)],
        " x\n\ny\n",
    )


def test_very_long_texts_are_not_truncated(spark):
    words = generate_words(random.Random(2), 400_000, vocabulary=10**6)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[-25:])),
        (3, "w " * 300_000),
        (4, "z" * 3_000_000),
    ]
    counts = {
        doc_id: result[:2] for doc_id, result in results(table(spark, rows)).items()
    }
    assert counts == {1: (400_000, 0), 2: (25, 25), 3: (300_000, 299_999), 4: (1, 0)}


def test_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "x a b c"),
        (2, "x a b c"),
        (2, "y z"),
    ]
    actual = (
        remove_repeated_passages(table(spark, rows), 3)
        .orderBy("doc_id", "text")
        .select("doc_id", "text")
        .collect()
    )
    assert list(map(tuple, actual)) == [*rows[:3], (2, "x "), (2, "x "), (2, "y ")]


@pytest.mark.parametrize("lower_halves", [1, 3])
def test_finds_first_occurrences_despite_duplicates_and_partial_hash_collisions(
    lower_halves,
):
    rng = random.Random(lower_halves)
    doc_ids = [-(2**63), 0, 2**63 - 1]
    rows = [
        (
            rng.randrange(40),
            rng.randrange(lower_halves),
            rng.choice(doc_ids),
            rng.randrange(3),
        )
        for _ in range(300)
    ]
    fields = ["high", "low", "doc", "word"]
    records, is_repeat = _flag_repeat_occurrences(
        build_records(
            EXTENSION_DTYPE, np.zeros(len(rows)), **dict(zip(fields, zip(*rows)))
        )
    )
    first_occurrences = {
        min(other for other in rows if other[:2] == row[:2]) for row in rows
    }
    assert sorted(records[~is_repeat][fields].tolist()) == sorted(first_occurrences)
    assert set(records[is_repeat][fields].tolist()) == set(rows) - first_occurrences


def test_query_normalizes_whitespace_and_hashes_edge_cases_without_regex(
    spark, tmp_path
):
    # The texts are synthetic; the last one is deliberately invalid UTF-8.
    passage = " ".join(generate_words(random.Random(3), 25))
    texts = [
        *EDGE_CASE_TEXTS,
        "\ta  b\x0bc\x1fd\x85e\r\n",
        passage,
        f" x\n{passage}\n\ny ",
        passage,
    ]
    encoded_texts = [None if text is None else text.encode() for text in texts] + [
        b"a\xff  b\xe6\xa2\n\xed\xa0\x80"
    ]
    rows = [*enumerate(encoded_texts), *enumerate(encoded_texts), (None, b" no\nid ")]
    docs_df = spark.createDataFrame(rows, "doc_id long, text binary").withColumn(
        "text", col("text").cast("string")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    result_df = queries.substring_dedup(spark, str(tmp_path))
    digest = sha2(trim(regexp_replace("text", r"\s+", " ")), 256)
    assert collect_tuples(result_df) == collect_tuples(
        remove_repeated_passages(docs_df).select(
            "doc_id", "n_words", "n_removed", digest
        )
    )
    assert "regexp" not in result_df._jdf.queryExecution().optimizedPlan().toString()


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
            n_words,
            n_removed,
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, (n_words, n_removed, retained_words) in reference_dedup_words(
            rows, 20
        ).items()
    }
    assert (
        set(map(tuple, queries.substring_dedup(spark, sample_dir).collect()))
        == expected
    )
    assert (
        set(connect_duckdb(sample_dir).sql(queries.SUBSTRING_DEDUP_SQL).fetchall())
        == expected
    )
