"""Tests for the corpus pipeline, using a synthetic corpus with a case targeting each stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from luxfield.session import materialize
from tests.llm.corpora import generate_words, table


def write_corpus(spark, output_dir, docs, labels, benchmark_items):
    table(spark, docs).write.parquet(f"{output_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(16)

    def make_prose(num_lines=4):
        return "\n".join(
            " ".join(generate_words(rng, 30)).capitalize() + "."
            for _ in range(num_lines)
        )

    docs = [
        (
            doc_id,
            make_prose() if doc_id < 40 else make_prose().upper().replace(" ", "$$ "),
        )
        for doc_id in range(60)
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id, _ in docs]
    item = make_prose(1)
    docs += [
        (60, None),
        (61, ""),
        (62, docs[0][1]),
        docs[1],
        (63, f"{docs[2][1]} More."),
        (64, f"{make_prose()} {item}"),
    ]
    docs += [(65, make_prose(3000)), (None, make_prose())]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        docs,
        [*labels, (None, None)],
        [(1, item), (2, None)],
    )


def test_each_stage_drops_expected_documents(spark, folder):
    docs_df = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    clean_ids = [None, *range(40), 65]
    for (_, stage), extra_ids in zip(
        corpus_pipeline.PIPELINE_STAGES,
        ([1, 62, 63, 64], [63, 64], [64], [], []),
        strict=True,
    ):
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, folder))
        assert sorted(
            str(row.doc_id) for row in docs_df.select("doc_id").collect()
        ) == sorted(map(str, clean_ids + extra_ids))
    assert docs_df.filter("NOT round_trip OR n_tokens = 0").isEmpty()


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", [None, 0, 0]),
        ("exact_dedup", [0, 40, 72]),
        ("jaccard_join", [None, 0, 0, 40, 70, 71, 72]),
        ("benchmark_decontamination", [None, 0, 0, 40, 70, 71, 72]),
        ("sentencepiece", [None, 0, 0, 40, 70, 71, 72]),
    ],
)
def test_isolated_stage_handles_edge_case_rows(spark, folder, name, kept):
    texts = dict(
        spark.read.parquet(f"{folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = [
        (None, texts[0]),
        (0, texts[0]),
        (0, texts[0]),
        (40, texts[40]),
        (70, None),
        (71, ""),
        (72, " \n"),
    ]
    result_df = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, table(spark, rows), folder
    )
    assert [row.doc_id for row in result_df.orderBy("doc_id").collect()] == kept


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [], [], [])
    ).isEmpty()
