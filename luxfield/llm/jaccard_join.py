"""Group near-duplicate documents with an exact Jaccard similarity join on word shingles, using parity sketches.

A parity sketch XORs each shingle into one position. Shared shingles cancel out, so the number of positions where two
sketches differ is bounded by the size of the sets' symmetric difference, which is at most ``d`` for similar sets.

1. Sets in the same size band get sketches with the same number of 64-bit blocks. By the pigeonhole principle, a
   similar set matches one of any ``d + 1`` blocks. Each set selects its rarest, so boilerplate yields no candidates.
2. Sets that select the same block share a candidate bucket (the ``circle`` column), keyed by the smallest document id
   with that block. A cluster of near duplicates shares hundreds of blocks, but only a few buckets.
3. Within a bucket, the Hamming distance of one-bit-per-shingle sketches prunes most pairs, and the rest are verified
   on the full sets. Already connected pairs are skipped, so a cluster of duplicates takes linear work.

A large bucket is first linked within small random tiles. Only the outliers, members left outside its largest
component, are then compared with all other members, tile by tile. Every similar pair ends up connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from luxfield.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    find_runs,
    bucketize_hashes,
    sum_segments,
)
from luxfield.llm.exchange import PACKET_SCHEMA, Exchange, build_records, route_count
from luxfield.llm.texts import (
    WordSpans,
    iter_chunks,
    select_id_and_text,
    sort_deterministically,
    to_list_array,
    count_text_bytes,
)
from luxfield.operators.components import connected_components
from luxfield.operators.joins import join_summary
from luxfield.session import materialize

# Band b holds sets of up to 2**b shingles. Lower bands would have too few blocks to choose from.
MIN_SIZE_BAND = 5

# Shingle budget per tile of a bucket. Each member adds a fixed overhead, which also bounds the members per tile.
TILE_SHINGLES = 1 << 20
MEMBER_SHINGLES = 256

# Random tiles only need to connect a large bucket's main cluster, and small tiles waste fewer comparisons.
RANDOM_TILE_MEMBERS = 64

# Enough bits per shingle that differing shingles rarely collide and cancel out.
SKETCH_BITS_PER_SHINGLE = 4

# Record kinds. A chunk sends one request per distinct block; repeats and sketch sizes go directly to its home route.
ASKING, WAITING, SIZE = range(3)

_ROUTING_FIELDS = [("route", "<u4"), ("other_route", "<u4"), ("kind", "u1")]
_BLOCK_FIELDS = [("key", "<u4"), ("doc", "<i8"), ("band", "u1")]
BLOCK_REQUEST_DTYPE = np.dtype([*_ROUTING_FIELDS, *_BLOCK_FIELDS, ("count", "<u4")])
BLOCK_RESPONSE_DTYPE = np.dtype(
    [*_ROUTING_FIELDS, *_BLOCK_FIELDS, ("count", "<i8"), ("circle", "<i8")]
)


class Similarity(NamedTuple):
    """Shingle size (``words``) and minimum Jaccard similarity (``percent``) for two texts to count as similar."""

    words: int = 5
    percent: int = 80

    def most_apart(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of each size and any similar set."""
        return sizes * (100 - self.percent) // self.percent

    def allows(
        self, distance: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, given their symmetric difference and the sum of their sizes."""
        return distance * (100 + self.percent) <= total_size * (100 - self.percent)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its component of the similarity graph.

    Text is split on ASCII whitespace with ASCII letters lowercased, and shingles are compared by 64-bit hash.
    A text shorter than the shingle size forms a single shingle; null or blank text matches nothing.

    Other columns and rows with a null id are ignored. The output has one row per id: rows that share an id are
    compared independently, and the largest shingle count is reported.
    """
    if similarity.words < 1 or not 0 < similarity.percent <= 100:
        raise ValueError(
            "shingles need a word, and the percentage must be from 1 to 100"
        )
    docs = select_id_and_text(docs).dropna(subset="doc_id")
    doc_buckets = materialize(_find_candidate_buckets(docs, similarity))
    members = doc_buckets.select(
        "doc_id", "n_shingles", explode("circles").alias("circle")
    )
    n_tiles = _tile_count(tile_shingles).alias("tiles")
    buckets = (
        members.groupBy("circle")
        .agg(n_tiles, count("*").alias("members"))
        .filter(col("members") > 1)
    )
    buckets = buckets.withColumn(
        "random_tiles", greatest("tiles", floor(col("members") / RANDOM_TILE_MEMBERS))
    )
    members = materialize(join_summary(members, buckets, ["circle"]))
    # This is the only shuffle of the full corpus; later steps read only the bucket members' texts.
    texts = materialize(members.join(docs, "doc_id").distinct())

    # Assign each member to two random tiles, so components can connect across the tiles of a large bucket.
    random_tile_ids = array_distinct(
        array(_tile_id("random_tiles", 0), _tile_id("random_tiles", 1))
    )
    roots = _find_components(
        _find_edges_in_tiles(
            texts.withColumns({"seats": random_tile_ids, "root": col("doc_id")}),
            similarity,
        )
    )
    is_large = col("random_tiles") > 1
    if not members.filter(is_large).isEmpty():
        roots = materialize(roots)
        assignments = _assign_outliers_to_tiles(
            _with_roots(members.filter(is_large), roots), tile_shingles
        )
        tiled_df = assignments.join(
            texts.filter(is_large).select("doc_id", "circle", "text"),
            ["doc_id", "circle"],
        )
        roots = _find_components(
            roots.unionByName(_find_edges_in_tiles(tiled_df, similarity))
        )
    return _with_roots(doc_buckets, roots).select(
        "doc_id", "n_shingles", col("root").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep rows whose id is null or the smallest in its ``find_near_duplicate_groups`` group, with all columns."""
    duplicates = find_near_duplicate_groups(docs, similarity).filter(
        col("doc_id") != col("component_id")
    )
    duplicates = materialize(duplicates.select("doc_id"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with per-text offsets."""
    words = WordSpans.of(pc.ascii_lower(texts))
    # Zero-pad each text, so one shorter than the shingle size still yields a full shingle.
    starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
    padded = np.zeros(words.offsets[-1] + shingle_size * len(texts), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes()
    counts = np.maximum(words.window_counts(shingle_size), words.counts > 0)
    shingles = rolling_hashes(padded, shingle_size)[concat_ranges(starts, counts)]
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = run_start_mask(shingles, counts_to_segment_ids(counts))
    return shingles[is_first], counts_to_offsets(is_first)[offsets]


def build_parity_sketch(shingles: np.ndarray, width: int) -> np.ndarray:
    """Build a sketch of ``width`` 64-bit words by flipping one bit per shingle."""
    flips = np.bincount(bucketize_hashes(shingles, 64 * width), minlength=64 * width)
    return np.packbits(flips.astype(np.uint8) & 1).view(np.uint64)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes - 1)[1], MIN_SIZE_BAND).astype(np.int64)


def _sketch_blocks(
    shingles: np.ndarray, offsets: np.ndarray, similarity: Similarity
) -> tuple[np.ndarray, ...]:
    """Sketch each set for its own size band and any higher band that could contain a similar set.

    Returns each sketch's text index and band, and each candidate block's sketch index and key. Candidates are the
    non-zero blocks, plus the first zero blocks if more are needed to satisfy the pigeonhole principle.
    """
    sizes = np.diff(offsets)
    bands_per_text = (
        _size_band(sizes + similarity.most_apart(sizes)) - _size_band(sizes) + 1
    )
    text_idx = counts_to_segment_ids(bands_per_text)
    bands = concat_ranges(_size_band(sizes), bands_per_text)
    sizes = sizes[text_idx]
    widths = np.maximum(2 * similarity.most_apart(1 << bands), 1)
    block_offsets = counts_to_offsets(widths)

    hashes = shingles[concat_ranges(offsets[text_idx], sizes)]
    block_idx = np.repeat(block_offsets[:-1], sizes) + bucketize_hashes(
        hashes, np.repeat(widths, sizes)
    )
    run_starts, _ = find_runs(block_idx)
    blocks = np.zeros(block_offsets[-1], np.uint64)
    blocks[block_idx[run_starts]] = np.bitwise_xor.reduceat(hashes, run_starts)

    is_candidate = blocks != 0
    zero_idx = np.flatnonzero(blocks == 0)
    n_missing = np.maximum(
        similarity.most_apart(sizes)
        + (sizes > 0)
        - sum_segments(is_candidate, block_offsets),
        0,
    )
    is_candidate[
        zero_idx[
            concat_ranges(np.searchsorted(zero_idx, block_offsets[:-1]), n_missing)
        ]
    ] = True
    keys = mix64(
        blocks[is_candidate] + mix64(concat_ranges(bands << 40, widths)[is_candidate])
    )
    return text_idx, bands, counts_to_segment_ids(widths)[is_candidate], keys


def _find_candidate_buckets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and bucket ids (``circles``). Similar documents share at least one bucket."""
    exchange = Exchange(route_count(docs.sparkSession, count_text_bytes(docs)))

    def pack_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield exchange.pack(
                _build_block_requests(chunk, similarity, exchange),
                chunk["doc_id"][0].as_py(),
            )

    requests = sort_deterministically(docs).mapInArrow(pack_requests, PACKET_SCHEMA)
    responses = exchange.deliver(
        requests,
        BLOCK_REQUEST_DTYPE,
        lambda route, records: exchange.pack(_build_block_responses(records), route),
        PACKET_SCHEMA,
    )
    schema = "doc_id long, n_shingles long, circles array<long>"
    candidates = exchange.deliver(
        responses,
        BLOCK_RESPONSE_DTYPE,
        lambda _, records: _select_rarest_buckets(records, similarity),
        schema,
    )
    bucket_ids = array_distinct(flatten(collect_set("circles")))
    return candidates.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), bucket_ids.alias("circles")
    )


def _build_block_requests(
    chunk: pa.RecordBatch, similarity: Similarity, exchange: Exchange
) -> np.ndarray:
    """Build block frequency requests. ``other_route`` is the home route for ``ASKING`` records, else the block's."""
    ids = chunk["doc_id"].to_numpy()
    shingles, offsets = build_shingle_sets(chunk["text"], similarity.words)
    text_idx, bands, sketch_idx, keys = _sketch_blocks(shingles, offsets, similarity)
    doc_ids = ids[text_idx]
    home_route = exchange.route_of(ids[:1])[0]
    block_routes = bucketize_hashes(keys, exchange.routes)

    order = np.argsort(keys)
    run_starts, run_lengths = find_runs(keys[order])
    counts = np.zeros(len(keys), np.uint32)
    counts[np.minimum.reduceat(order, run_starts)] = run_lengths
    is_request = counts > 0
    fields = {
        "key": keys,
        "doc": doc_ids[sketch_idx],
        "band": bands[sketch_idx],
        "count": counts,
    }
    routes = np.where(is_request, block_routes, home_route)
    other_routes = np.where(is_request, home_route, block_routes)
    blocks = build_records(
        BLOCK_REQUEST_DTYPE,
        routes,
        other_route=other_routes,
        kind=np.where(is_request, ASKING, WAITING),
        **fields,
    )
    # SIZE records store the sketch's block count in ``key`` and the set's shingle count in ``count``.
    n_blocks = np.bincount(sketch_idx, minlength=len(text_idx))
    n_shingles = np.diff(offsets)[text_idx]
    fields = {"key": n_blocks, "doc": doc_ids, "band": bands, "count": n_shingles}
    return np.concatenate(
        [
            blocks,
            build_records(
                BLOCK_REQUEST_DTYPE,
                np.full(len(text_idx), home_route),
                kind=SIZE,
                **fields,
            ),
        ]
    )


def _build_block_responses(requests: np.ndarray) -> np.ndarray:
    """Respond to each request for a shared block with the block's global frequency and smallest document id."""
    request_idx = np.flatnonzero(requests["kind"] == ASKING)
    request_idx = request_idx[np.argsort(requests["key"][request_idx])]
    run_starts, run_lengths = find_runs(requests["key"][request_idx])
    counts = np.repeat(
        np.add.reduceat(requests["count"][request_idx].astype(np.int64), run_starts),
        run_lengths,
    )
    bucket_ids = np.repeat(
        np.minimum.reduceat(requests["doc"][request_idx], run_starts), run_lengths
    )
    is_shared = counts > 1

    outgoing = requests.take(
        np.concatenate(
            [request_idx[is_shared], np.flatnonzero(requests["kind"] != ASKING)]
        )
    )
    responses = build_records(
        BLOCK_RESPONSE_DTYPE,
        **{name: outgoing[name] for name in BLOCK_REQUEST_DTYPE.names},
    )
    shared_responses = responses[: is_shared.sum()]
    shared_requests = outgoing[: is_shared.sum()]
    shared_responses["route"], shared_responses["other_route"] = (
        shared_requests["other_route"],
        shared_requests["route"],
    )
    shared_responses["count"], shared_responses["circle"] = (
        counts[is_shared],
        bucket_ids[is_shared],
    )
    return responses


def _select_rarest_buckets(
    responses: np.ndarray, similarity: Similarity
) -> pa.RecordBatch:
    """Select the buckets of each sketch's rarest blocks. Unique blocks count as rarest but produce no bucket."""
    sketches = responses.compress(responses["kind"] == SIZE)
    blocks = responses.compress(responses["kind"] != SIZE)
    keys = blocks["other_route"].astype(np.uint64) << 32 | blocks["key"]
    response_idx = np.flatnonzero(blocks["kind"] == ASKING)
    response_idx = response_idx[np.argsort(keys[response_idx])]
    match_idx = response_idx[np.searchsorted(keys[response_idx], keys)]
    counts = blocks["count"][match_idx]
    bucket_ids = blocks["circle"][match_idx]

    ids = np.unique(sketches["doc"])
    sketch_keys, block_sketch_keys = (
        np.searchsorted(ids, part["doc"]) << 8 | part["band"]
        for part in (sketches, blocks)
    )
    order = np.lexsort((bucket_ids, counts, block_sketch_keys))
    starts = np.searchsorted(block_sketch_keys[order], sketch_keys)
    n_shared = np.searchsorted(block_sketch_keys[order], sketch_keys, "right") - starts
    n_selected = np.clip(
        similarity.most_apart(sketches["count"]) + 1 - (sketches["key"] - n_shared),
        0,
        n_shared,
    )
    # Blocks from rows with the same id are indistinguishable, so the first such row selects all of them.
    _, first_rows, inverse, key_counts = np.unique(
        sketch_keys, return_index=True, return_inverse=True, return_counts=True
    )
    n_selected = np.where(
        key_counts[inverse] == 1,
        n_selected,
        n_shared * (first_rows[inverse] == np.arange(len(sketch_keys))),
    )

    sketch_idx = counts_to_segment_ids(n_selected)
    bucket_ids = bucket_ids[order[concat_ranges(starts, n_selected)]]
    is_first = run_start_mask(sketch_idx, bucket_ids)
    bucket_lists = to_list_array(
        bucket_ids[is_first], counts_to_offsets(is_first)[counts_to_offsets(n_selected)]
    )
    doc_ids = sketches["doc"].copy()
    sizes = sketches["count"].copy()
    return pa.record_batch(
        {"doc_id": doc_ids, "n_shingles": sizes, "circles": bucket_lists}
    )


def _tile_count(tile_shingles: int, condition: Column | None = None) -> Column:
    """Return the number of tiles a bucket needs. Weights are capped so a tile fits several of even the largest sets."""
    weight = least(col("n_shingles") + MEMBER_SHINGLES, lit(tile_shingles // 4))
    return ceil(
        F.sum(weight if condition is None else when(condition, weight)) / tile_shingles
    )


def _tile_id(count_col: str, seed: int) -> Column:
    return pmod(xxhash64("circle", "doc_id", lit(seed)), col(count_col))


def _assign_outliers_to_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign tiles so each member outside its bucket's largest component shares a tile with every other member."""
    component_sizes = members.groupBy("circle", "root").count()
    largest_components = component_sizes.groupBy("circle").agg(
        F.max(struct("count", "root"))["root"].alias("main")
    )
    members = materialize(join_summary(members, largest_components, ["circle"]))
    is_outlier = col("root") != col("main")
    outlier_tile_counts = (
        members.groupBy("circle")
        .agg(_tile_count(tile_shingles, is_outlier).alias("stray_tiles"))
        .dropna()
    )

    # Tiles form a grid. Every member is replicated across one column, and each outlier across one row as well.
    n_tiles = col("tiles")
    row_start = _tile_id("stray_tiles", 2) * col("tiles")
    column_tiles = sequence(
        _tile_id("tiles", 0), col("stray_tiles") * n_tiles - 1, n_tiles
    )
    tile_ids = when(
        is_outlier,
        array_union(column_tiles, sequence(row_start, row_start + n_tiles - 1)),
    ).otherwise(column_tiles)
    return join_summary(members, outlier_tile_counts, ["circle"]).withColumn(
        "seats", tile_ids
    )


def _find_edges_in_tiles(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(doc_id, root)`` edges connecting all similar members that share a tile id in ``seats``."""

    def iter_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in iter_chunks(batches):
            shingles, offsets = build_shingle_sets(chunk["text"], similarity.words)
            key_columns = (
                chunk[name].to_pylist() for name in ("circle", "tile", "root")
            )
            yield from zip(*key_columns, np.split(shingles, offsets[1:-1]))

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = []
        edge_type = pa.struct({"doc_id": pa.int64(), "root": pa.int64()})
        for _, tile in groupby(iter_shingle_sets(batches), itemgetter(0, 1)):
            _, _, old_roots, sets = zip(*tile)
            new_roots = _merge_similar_components(
                np.array(old_roots), sets, similarity
            ).tolist()
            edges += {
                (node, new)
                for old, new in zip(old_roots, new_roots)
                if old != new
                for node in (old, new)
            }
            if len(edges) > 10_000:
                yield pa.RecordBatch.from_struct_array(pa.array(edges, edge_type))
                edges = []
        yield pa.RecordBatch.from_struct_array(pa.array(edges, edge_type))

    exploded_df = members.select(
        "circle", "root", "text", explode("seats").alias("tile")
    )
    partitioned_df = exploded_df.repartition("circle", "tile").sortWithinPartitions(
        "circle", "tile", "root"
    )
    return partitioned_df.mapInArrow(find_edges, "doc_id long, root long")


def _merge_similar_components(
    roots: np.ndarray, sets: tuple[np.ndarray, ...], similarity: Similarity
) -> np.ndarray:
    """Merge the components of similar sets and return the smallest root in each set's component."""
    sizes = np.array([len(shingles) for shingles in sets])
    width = int(sizes.mean()) * SKETCH_BITS_PER_SHINGLE // 64 + 1
    sketches = np.stack([build_parity_sketch(shingles, width) for shingles in sets])
    for i in range(len(sets) - 1):
        candidates = i + 1 + np.flatnonzero(roots[i + 1 :] != roots[i])
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        for j in candidates[
            similarity.allows(distances, sizes[candidates] + sizes[i])
        ].tolist():
            if roots[j] == roots[i]:
                continue
            total_size = sizes[i] + sizes[j]
            if similarity.allows(
                total_size
                - 2 * len(np.intersect1d(sets[i], sets[j], assume_unique=True)),
                total_size,
            ):
                low, high = sorted((roots[i], roots[j]))
                roots[roots == high] = low
    return roots


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(
        edges.withColumn("corpus", lit(0)), "corpus", "doc_id", "root"
    ).drop("corpus")


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )
