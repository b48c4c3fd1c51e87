"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Text is never
truncated, and empty input produces empty output. Extra columns, regardless of name, pass through every stage
except the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luxfield.llm.decontamination import drop_contaminated
from luxfield.llm.exact_dedup import drop_exact_duplicates
from luxfield.llm.jaccard_join import drop_near_duplicates
from luxfield.llm.quality import drop_low_quality
from luxfield.llm.queries import encode_and_verify, build_quality_model, read_table
from luxfield.session import IterationCheckpoint


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on ``labels``.

    Null and blank texts are dropped. The score threshold is inclusive. Rows are scored independently, regardless of id.
    """
    return drop_low_quality(docs, build_quality_model(spark, sf_dir))


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest, then the lowest id (nulls last).

    Null text is treated as empty, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Rows with null or blank text or a null id are retained. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and blank texts are retained. Rows that share an id, including a null id, are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and decode it to verify that the round trip is lossless.

    Null or empty text produces no tokens. Null ids and duplicate rows are preserved.
    """
    return encode_and_verify(docs)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_of_equals),
    ("jaccard_join", keep_one_of_similar),
    ("benchmark_decontamination", keep_uncontaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result replaces the previous Parquet checkpoint in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in PIPELINE_STAGES:
        docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs
