"""Exact deduplication of documents by text.

Rows are grouped by a 128-bit content hash and then by the content itself, so a hash collision can never merge two
different texts. Each task reduces its duplicates to one row before the shuffle, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    md5,
    replace,
    sha2,
    struct,
    unhex,
)

from luxfield.llm.texts import WHITE_SPACE, select_id_and_text
from luxfield.operators.joins import join_summary
from luxfield.session import configure, materialize

ColumnTransform = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace, so texts that differ only in line wrapping compare equal."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def hash_128(content: Column) -> Column:
    """Return the 16-byte MD5 digest of the content."""
    return unhex(md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    normalize: ColumnTransform = without_white_space,
    digest: ColumnTransform = hash_128,
) -> DataFrame:
    """Map each row to the canonical row among those with the same normalised text.

    The canonical row has the most code points in its original text, with ties broken by smallest id. Returns
    ``doc_id``, the canonical ``keep_id``, ``group_size``, a ``kept`` flag, and the normalised text's ``text_sha256``.

    Null text is treated as empty, and other columns are ignored. Identical rows are all counted and get the same
    result. Null ids sort last.
    """
    keyed_df = _add_dedup_keys(
        select_id_and_text(docs), normalize, digest, col("doc_id")
    )
    groups = materialize(_group_duplicates(keyed_df).drop("content"))
    collisions = materialize(
        groups.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    if collisions.isEmpty():
        matched_df = keyed_df.join(groups, "hash")
    else:
        colliding_df = keyed_df.join(collisions, "hash", "left_semi")
        resolved_df = join_summary(
            colliding_df, _group_duplicates(colliding_df), ["hash", "content"]
        )
        matched_df = keyed_df.join(
            groups.join(collisions, "hash", "left_anti").hint("rebalance"), "hash"
        ).unionByName(resolved_df)
    keep_id = col("keeper.doc_id")
    is_kept = col("rank") == col("keeper")
    return matched_df.select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        is_kept.alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: ColumnTransform = without_white_space,
    digest: ColumnTransform = hash_128,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns. Identical rows are reduced to one."""
    configure(docs.sparkSession)
    keyed_df = _add_dedup_keys(docs, normalize, digest, struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("hash", "content").orderBy("rank")
    )
    return (
        keyed_df.withColumn("place", row_number)
        .filter(col("place") == 1)
        .select("row.*")
    )


def _add_dedup_keys(
    docs: DataFrame,
    normalize: ColumnTransform,
    digest: ColumnTransform,
    payload: Column,
) -> DataFrame:
    text = coalesce("text", lit(""))
    rank = struct(
        (-length(text)).alias("brevity"), isnull("doc_id").alias("is_unnamed"), "doc_id"
    )
    normalized_df = docs.select(
        payload, rank.alias("rank"), normalize(text).alias("content")
    )
    return normalized_df.withColumns(
        {"hash": digest(col("content")), "text_sha256": sha2("content", 256)}
    )


def _group_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy("hash", "content").agg(
        F.min("rank").alias("keeper"), count("*").alias("group_size")
    )
