"""Tests for exact text deduplication."""

from __future__ import annotations

import hashlib

import duckdb
import pytest
from pyspark.sql.functions import lower, md5, substring, unhex

from luxfield.llm import queries
from luxfield.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    hash_128,
)
from tests.llm.corpora import table

LONG_TEXT = "x" * 2_000_000
ROWS = [
    *[(1, "ab"), (2, "a b"), (3, "a\x0bb"), (4, "a b"), (5, "AB")],
    *[(6, None), (7, ""), (8, "\r\n"), (9, LONG_TEXT + "1"), (10, LONG_TEXT + "2")],
    *[(11, "twice"), (11, "twice"), (None, "twice"), (None, "alone")],
]


def always_colliding(content):
    return unhex(md5(substring(content, 1, 0)))


def sometimes_colliding(content):
    return unhex(md5(lower(content)))


@pytest.mark.parametrize("digest", [hash_128, always_colliding, sometimes_colliding])
def test_keeps_longest_text_then_lowest_id_despite_hash_collisions(spark, digest):
    docs_df = table(spark, ROWS)
    actual = (
        find_exact_duplicates(docs_df, digest=digest)
        .orderBy("doc_id", "keep_id")
        .collect()
    )
    assert [tuple(row)[:4] for row in actual] == [
        *[(None, None, 1, True), (None, 11, 3, False)],
        *[
            (1, 2, 3, False),
            (2, 2, 3, True),
            (3, 2, 3, False),
            (4, 4, 1, True),
            (5, 5, 1, True),
        ],
        *[
            (6, 8, 3, False),
            (7, 8, 3, False),
            (8, 8, 3, True),
            (9, 9, 1, True),
            (10, 10, 1, True),
        ],
        *[(11, 11, 3, True), (11, 11, 3, True)],
    ]
    assert actual[3].text_sha256 == hashlib.sha256(b"ab").hexdigest()
    deduped_df = drop_exact_duplicates(docs_df, digest=digest)
    assert deduped_df.columns == docs_df.columns
    assert [
        row.doc_id for row in deduped_df.select("doc_id").orderBy("doc_id").collect()
    ] == [None, 2, 4, 5, 8, 9, 10, 11]


def test_partially_deduplicates_before_shuffle(spark):
    plan = (
        drop_exact_duplicates(table(spark, ROWS[:3]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_empty_table(spark):
    assert (
        find_exact_duplicates(table(spark, [])).isEmpty()
        and drop_exact_duplicates(table(spark, [])).isEmpty()
    )


def test_query_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = conn.sql(queries.EXACT_DEDUP_SQL).fetchall()
    assert sorted(
        map(tuple, queries.exact_dedup(spark, sample_dir).collect())
    ) == sorted(expected)
