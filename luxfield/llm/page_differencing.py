"""Extract the main text of web pages by diffing each page against its nearest neighbour to remove boilerplate.

Pages on the same host with similar paths share a template. With pages sorted by path, the longest common subsequence
of lines between neighbours is therefore treated as template text. Only line hashes are sorted and paired.

Markup handles two cases that diffing cannot. Menus and ads whose text varies between pages are dropped if they are
marked up as such or contain only links. Paragraphs in a marked-up article are kept even if they also appear in the
neighbouring page.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from luxfield.llm.html_lines import extract_text_lines
from luxfield.llm.urls import url_host, url_path
from luxfield.operators.keyed import first_per_key
from luxfield.session import configure, materialize

PAGE_KEYS = ["host", "content"]


def extract_main_text(pages: DataFrame, duplicate_threshold: float = 0.9) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each page's full ``html``, one line per block.

    Pages on a host with identical lines are treated as one, using the smallest path. Distinct pages with the same path
    are ordered by content hash. A neighbour containing at least ``duplicate_threshold`` of a page's text may be a near
    duplicate, so the other neighbour is preferred. It is never used if the overlap meets the threshold for both pages.

    Null HTML yields empty text, and other columns are ignored. Pages without a host or neighbour are filtered by
    markup alone. Ids do not affect the result: null ids pass through, and duplicate rows are all returned.
    """
    configure(pages.sparkSession)
    lines_type = pa.list_(pa.struct({"text": pa.string(), "is_prose": pa.bool_()}))

    @arrow_udf("array<struct<text: string, is_prose: boolean>>")
    def parse_lines(html: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_lines(page.as_py() or "") for page in html], lines_type
        )

    def diff_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared_lines = pa.array(
                [
                    _find_template_lines(page, duplicate_threshold)
                    for page in batch.to_pylist()
                ],
                pa.list_(pa.int32()),
            )
            yield batch.select(PAGE_KEYS).append_column("shared", shared_lines)

    parsed_df = pages.select(
        "page_id",
        "url",
        url_host("url").alias("host"),
        parse_lines("html").alias("lines"),
    )
    parsed_df = parsed_df.withColumn("content", xxhash64("lines"))
    paired_df = _with_neighbours(
        materialize(_build_page_outlines(parsed_df.filter(col("host") != "")))
    )
    template_df = paired_df.mapInArrow(
        diff_pages, "host string, content long, shared array<int>"
    )
    annotated_df = parsed_df.join(
        materialize(template_df.filter(F.size("shared") > 0)), PAGE_KEYS, "left"
    )
    content_indices = array_except(
        transform("lines", lambda _, i: i), coalesce("shared", array())
    )
    content_lines = transform(content_indices, lambda i: get("lines", i)["text"])
    return annotated_df.select(
        "page_id", "url", array_join(content_lines, "\n").alias("text")
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence, using Hirschberg's linear-space algorithm."""
    common = set(left) & set(right)
    indices = [i for i, value in enumerate(left) if value in common]
    left, right = [left[i] for i in indices], [
        value for value in right if value in common
    ]
    if len(left) <= 1 or left == right:
        return indices
    if prefix_len := len(commonprefix([left, right])):
        return indices[:prefix_len] + [
            indices[prefix_len + i]
            for i in _hirschberg_lcs(left[prefix_len:], right[prefix_len:])
        ]
    return [indices[i] for i in _hirschberg_lcs(left, right)]


def _hirschberg_lcs(left: list[int], right: list[int]) -> list[int]:
    mid = len(left) // 2
    split = int(
        np.argmax(
            _lcs_lengths(left[:mid], right)
            + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
    )
    suffix_indices = longest_common_subsequence(left[mid:], right[split:])
    return longest_common_subsequence(left[:mid], right[:split]) + [
        mid + i for i in suffix_indices
    ]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    right, lengths = np.array(right, np.int64), np.zeros(len(right) + 1, np.int32)
    for value in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == value))
        )
    return lengths


def _build_page_outlines(parsed_df: DataFrame) -> DataFrame:
    """Return one row per distinct page. Its ``own`` struct sorts by host and path and holds all a neighbour needs."""
    lengths = transform("lines.text", lambda line: F.length(line))
    size = aggregate(lengths, lit(0), lambda total, length: total + length)
    hashes = transform("lines.text", lambda line: xxhash64(line))
    outline = struct(
        "host",
        url_path("url").alias("path"),
        "content",
        size.alias("size"),
        hashes.alias("hashes"),
    )
    outlines = parsed_df.select(
        *PAGE_KEYS, outline.alias("own"), lengths.alias("lengths"), "lines.is_prose"
    )
    return first_per_key(outlines, PAGE_KEYS, [col("own.path")])


def _with_neighbours(outlines: DataFrame) -> DataFrame:
    """Add the previous and next outlines as ``before`` and ``after``, without sending a whole host to one task.

    Pages are range partitioned, and each partition's first and last rows are replicated to the adjacent partitions,
    so the result does not depend on the partition boundaries.
    """
    partitioned_df = outlines.repartitionByRange("host", col("own.path"), "content")
    tagged_df = materialize(partitioned_df.withColumn("stretch", spark_partition_id()))
    bounds = tagged_df.groupBy("stretch").agg(
        F.min("own").alias("first"), F.max("own").alias("last")
    )
    boundary_rows = bounds.selectExpr(
        "stack(2, stretch - 1, first, stretch + 1, last) AS (stretch, own)"
    )
    window = Window.partitionBy("stretch").orderBy(
        "own.host", "own.path", "own.content"
    )
    return (
        tagged_df.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumns(
            {"before": lag("own").over(window), "after": lead("own").over(window)}
        )
        .filter(isnotnull("content"))
    )


def _find_template_lines(page: dict, duplicate_threshold: float) -> list[int]:
    """Return the indices of non-prose lines shared with the nearest overlapping, non-duplicate neighbour."""
    outline = page["own"]
    candidates = [(False, 0, 0, [])]
    for neighbour in (
        other
        for other in (page["before"], page["after"])
        if other and other["host"] == outline["host"]
    ):
        shared_lines = longest_common_subsequence(
            outline["hashes"], neighbour["hashes"]
        )
        shared_size = sum(page["lengths"][i] for i in shared_lines)
        if (
            0
            < shared_size
            < duplicate_threshold * max(outline["size"], neighbour["size"])
        ):
            prefix_len = len(commonprefix([outline["path"], neighbour["path"]]))
            candidates.append(
                (
                    shared_size < duplicate_threshold * outline["size"],
                    prefix_len,
                    shared_size,
                    shared_lines,
                )
            )
    *_, shared_lines = max(candidates)
    return [i for i in shared_lines if not page["is_prose"][i]]
