"""Remove all long byte strings that occur more than once, using a distributed merge sort of suffixes.

Each task sorts the suffixes of a chunk of documents, range-partitions them at sampled splitters and sends each range
a front-coded run. Each range merges its runs with a loser tree, producing its part of the suffix array and of the
longest common prefix (LCP) array.

The suffix array is sparse but still finds every repeat. Each window of the target length selects one of its
positions, the minimizer, based only on content, so equal windows select the same offset and adjacent windows usually
select the same position. Only those suffixes are sorted. Each is truncated at the end of its last window and stores
a *lead*: the preceding bytes, back to the start of its first window. Two suffixes indicate a repeat when their common
lead and common prefix together reach the target length.

Suffixes with the same *core*, the prefix contained in all their windows, must go to the same range. To avoid skew
when a core is frequent enough to overload a range, its windows are sorted individually and spread across ranges.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, rand

from luxfield.llm.arrays import GOLDEN_GAMMA, counts_to_offsets, run_start_mask
from luxfield.llm.exchange import (
    PACKET_SCHEMA,
    Exchange,
    apply_per_address,
    route_count,
)
from luxfield.llm.sorted_runs import (
    Entry,
    common_prefix,
    front_code,
    front_decode,
    merge_runs,
)
from luxfield.llm.spans import (
    SPANS_TYPE,
    gather_spans,
    merge_spans,
    send_spans,
    spans_to_arrow,
    spans_from_arrow,
    remove_spans,
)
from luxfield.llm.texts import (
    TextBuffer,
    iter_chunks,
    select_id_and_text,
    sort_deterministically,
    count_text_bytes,
)
from luxfield.session import materialize

# Number of windows per tile when computing minimizers, small enough to fit in the CPU cache.
TILE_SIZE = 1 << 16

# Number of suffixes a task sorts at once, and the text size that yields roughly that many.
RUN_SUFFIXES = 1 << 16
RUN_TEXT_BYTES = 8 << 20

# Number of cores sampled per range.
OVERSAMPLING = 32

# Upper limit on runs per chunk and on splitters. Larger range counts use a multi-level merge.
FAN_OUT = 1 << 14

RUN_SCHEMA = "address long, is_settled boolean, entries int, size int, payload binary"


class _Suffix(NamedTuple):
    string: bytes
    lead: bytes
    doc: int
    position: int
    range: int = 0


class _RangePartitioning(NamedTuple):
    """Partitioning of suffixes by core: first by ``splitters``, then by checksum into ``lanes`` hash buckets.

    ``crowded`` holds the checksums of skewed cores, whose windows go to the ``spare`` ranges after the regular ones.
    """

    splitters: list[bytes]
    lanes: int
    crowded: frozenset[int]
    spare: int

    @property
    def ordinary(self) -> int:
        return (len(self.splitters) + 1) * self.lanes


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, fan_out: int = FAN_OUT
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also starts at another position in the corpus.

    Texts are compared as UTF-8. All occurrences are removed, including those that overlap or share a document;
    substrings never cross document boundaries. Returns one row per input row with ``doc_id``, ``n_bytes``, the
    maximal removed ``spans`` of byte positions, and the ``kept`` bytes, which are binary because a span boundary
    may fall inside a character.

    Null text is treated as empty, and other columns are ignored. Rows with a null ID are returned without being
    deduplicated or matched against. Duplicate rows count as repeats like any other. If rows share an ID, positions
    flagged in any of them are removed from all.
    """
    if length < 8:
        raise ValueError("strings must be at least 8 bytes long")
    docs = select_id_and_text(docs)
    docs_with_id = docs.dropna(subset="doc_id")
    corpus_bytes = count_text_bytes(docs)
    exchange = Exchange(route_count(docs.sparkSession, corpus_bytes))
    partitioning = _choose_ranges(
        docs_with_id, length, exchange.routes, corpus_bytes, fan_out
    )
    first_stride, *later_strides = Exchange(
        partitioning.ordinary + partitioning.spare, fan_out
    ).strides()

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, RUN_TEXT_BYTES):
            sender = exchange.route_of(chunk["doc_id"].to_numpy())[0]
            for suffixes, settled_spans in _deduplicate_suffixes(chunk, length):
                yield _to_record_batch([_pack_row(sender, True, settled_spans, [])])
                assigned_suffixes = _assign_ranges(suffixes, partitioning, length)
                while run := sorted(islice(assigned_suffixes, RUN_SUFFIXES)):
                    yield _to_record_batch(
                        _partition_into_runs(run, first_stride, sender)
                    )

    def merge_and_repartition(
        stride: int, address: int, runs: pa.Table
    ) -> pa.RecordBatch:
        rows = runs.to_pylist()
        suffixes = (
            _Suffix(string, *fields) for string, _, fields in _merge_encoded_runs(rows)
        )
        settled_rows = [tuple(row.values()) for row in rows if row["is_settled"]]
        return _to_record_batch(
            [*_partition_into_runs(suffixes, stride, address), *settled_rows]
        )

    def merge_range(address: int, runs: pa.Table) -> pa.RecordBatch:
        rows = runs.to_pylist()
        repeated_spans = [
            span
            for group in _group_by_common_prefix(
                _merge_encoded_runs(rows), _core_length(length)
            )
            for span in _find_repeated_spans(group, length)
        ]
        spans = [
            np.array(repeated_spans, np.int64).reshape(-1, 3).T,
            *(_unpack_row(row, 3)[0] for row in rows if row["is_settled"]),
        ]
        return send_spans(exchange, address, *np.hstack(spans))

    runs = sort_deterministically(docs_with_id).mapInArrow(send_runs, RUN_SCHEMA)
    for stride in later_strides:
        runs = apply_per_address(
            runs, partial(merge_and_repartition, stride), RUN_SCHEMA
        )
    duplicate_spans = materialize(
        gather_spans(exchange, apply_per_address(runs, merge_range, PACKET_SCHEMA))
    )
    docs_with_spans = docs.join(duplicate_spans, "doc_id", "left")
    return docs_with_spans.mapInArrow(
        _remove_byte_spans,
        f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary",
    )


def _core_length(length: int) -> int:
    """Return the core length. Shorter cores let more windows share a minimizer but produce more false positives."""
    return max(8, length // 5)


def _find_minimizers(texts: TextBuffer, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window starts where the minimizer changes, and the new minimizer position at each."""
    octets = texts.octets()
    n_windows = texts.offsets[-1] - length + 1
    n_candidates = length - _core_length(length) + 1
    index_bits = (TILE_SIZE + n_candidates).bit_length()
    change_points = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.int64)]
    for tile_start in range(0, n_windows, TILE_SIZE):
        min_hashes = (
            octets[
                tile_start : min(tile_start + TILE_SIZE, n_windows) + n_candidates - 1
            ]
            * GOLDEN_GAMMA
        )
        min_hashes >>= index_bits
        min_hashes <<= index_bits
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        run_starts = np.flatnonzero(run_start_mask(min_hashes))
        change_points.append(tile_start + run_starts)
        minimizers.append(
            tile_start + (min_hashes[run_starts] % (1 << index_bits)).astype(np.int64)
        )
    change_points = np.concatenate(change_points)
    minimizers = np.concatenate(minimizers)
    return (
        change_points[run_start_mask(minimizers)],
        minimizers[run_start_mask(minimizers)],
    )


def _sample_suffixes(texts: TextBuffer, length: int) -> np.ndarray:
    """Return a (text index, lead start, position, end) row for every suffix that starts at a minimizer."""
    change_points, minimizers = _find_minimizers(texts, length)
    starts = np.union1d(change_points, texts.offsets)
    starts, next_starts = starts[:-1], starts[1:]
    text_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    in_bounds = starts + length <= texts.offsets[text_idx + 1]
    text_idx = text_idx[in_bounds]
    starts = starts[in_bounds]
    next_starts = next_starts[in_bounds]
    positions = minimizers[np.searchsorted(change_points, starts, "right") - 1]
    return np.stack(
        [
            text_idx,
            starts,
            positions,
            np.minimum(next_starts - 1 + length, texts.offsets[text_idx + 1]),
        ],
        axis=1,
    )


def _deduplicate_suffixes(
    chunk: pa.RecordBatch, length: int
) -> Iterator[tuple[list[_Suffix], np.ndarray]]:
    """Yield a chunk's suffixes in deduplicated batches, with the spans of the duplicates, which are known repeats."""
    texts = TextBuffer.of(chunk["text"])
    chunk_doc_ids = chunk["doc_id"].to_numpy()
    sampled = _sample_suffixes(texts, length)
    data = texts.data
    for batch_start in range(0, len(sampled), RUN_SUFFIXES):
        text_idx, starts, positions, ends = sampled[
            batch_start : batch_start + RUN_SUFFIXES
        ].T
        doc_ids, doc_offsets, seen = (
            chunk_doc_ids[text_idx],
            texts.offsets[text_idx],
            {},
        )
        bounds = enumerate(zip(starts.tolist(), positions.tolist(), ends.tolist()))
        first_idx = np.array(
            [
                seen.setdefault((data[pos:end], data[start:pos]), i)
                for i, (start, pos, end) in bounds
            ]
        )
        distinct_idx = list(seen.values())
        locations = zip(
            doc_ids[distinct_idx].tolist(),
            (positions - doc_offsets)[distinct_idx].tolist(),
        )
        is_duplicate = np.bincount(first_idx)[first_idx] > 1
        settled_spans = merge_spans(
            doc_ids[is_duplicate],
            (starts - doc_offsets)[is_duplicate],
            (ends - doc_offsets)[is_duplicate],
        )
        yield [
            _Suffix(*content, *location) for content, location in zip(seen, locations)
        ], np.stack(settled_spans)


def _choose_ranges(
    docs: DataFrame, length: int, count: int, corpus_bytes: int, fan_out: int
) -> _RangePartitioning:
    """Build a partitioning with roughly ``count`` ranges from a sample of cores.

    The driver collects ``OVERSAMPLING`` cores for each of at most ``fan_out`` splitters, plus the checksums of cores
    frequent enough to fill a range on their own, which cannot outnumber the ranges.
    """
    core_length = _core_length(length)
    windows_per_suffix = (length - core_length + 2) // 2
    sample_fraction = min(
        1.0, OVERSAMPLING * count * windows_per_suffix / max(corpus_bytes, 1)
    )
    doc_fraction = sample_fraction**0.5

    def sample_cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for chunk in iter_chunks(batches, max(1, int(RUN_TEXT_BYTES * doc_fraction))):
            for suffixes, _ in _deduplicate_suffixes(chunk, length):
                sample_idx = np.flatnonzero(
                    rng.random(len(suffixes)) < sample_fraction / doc_fraction
                )
                yield pa.record_batch(
                    {
                        "core": pa.array(
                            [suffixes[i].string[:core_length] for i in sample_idx],
                            pa.binary(),
                        )
                    }
                )

    cores = materialize(
        docs.sample(doc_fraction, seed=0).mapInArrow(sample_cores, "core binary")
    )
    n_intervals = min(count, fan_out)
    sample = sorted(
        cores.orderBy(rand(0))
        .limit(OVERSAMPLING * n_intervals)
        .toArrow()["core"]
        .to_pylist()
    )
    splitters = sorted(
        {
            sample[len(sample) * i // n_intervals]
            for i in range(1, n_intervals)
            if sample
        }
    )
    skewed_counts = dict(
        cores.groupBy(crc32("core"))
        .count()
        .filter(col("count") >= OVERSAMPLING)
        .collect()
    )
    n_spare_ranges = sum(skewed_counts.values()) * windows_per_suffix // OVERSAMPLING
    return _RangePartitioning(
        splitters, -(-count // n_intervals), frozenset(skewed_counts), n_spare_ranges
    )


def _assign_ranges(
    suffixes: list[_Suffix], partitioning: _RangePartitioning, length: int
) -> Iterator[_Suffix]:
    """Assign a range ID to each suffix, expanding suffixes with a skewed core into individual windows."""
    core_length = _core_length(length)
    for string, lead, doc_id, position, _ in suffixes:
        if (
            checksum := zlib.crc32(core := string[:core_length])
        ) not in partitioning.crowded:
            range_id = (
                bisect_left(partitioning.splitters, core) * partitioning.lanes
                + checksum % partitioning.lanes
            )
            yield _Suffix(string, lead, doc_id, position, range_id)
            continue
        full_string = lead + string
        lead_start = position - len(lead)
        for start in range(len(full_string) - length + 1):
            window = full_string[start : start + length]
            yield _Suffix(
                window,
                b"",
                doc_id,
                lead_start + start,
                partitioning.ordinary + zlib.crc32(window) % partitioning.spare,
            )


def _partition_into_runs(
    suffixes: Iterable[_Suffix], stride: int, sender: int
) -> list[tuple]:
    """Partition sorted suffixes into one run per ``stride`` ranges, spreading runs over those ranges by ``sender``."""
    runs = defaultdict(list)
    for suffix in suffixes:
        runs[suffix.range // stride].append(suffix)
    return [
        _encode_run(group * stride + sender % stride, run)
        for group, run in runs.items()
    ]


def _merge_encoded_runs(rows: list[dict]) -> Iterator[Entry]:
    return merge_runs([_decode_run(row) for row in rows if not row["is_settled"]])


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    fields = {
        "address": pa.int64(),
        "is_settled": pa.bool_(),
        "entries": pa.int32(),
        "size": pa.int32(),
    }
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct({**fields, "payload": pa.binary()}))
    )


def _pack_row(
    at: int, is_settled: bool, numbers: np.ndarray, strings: Iterable[bytes]
) -> tuple:
    """Build a ``RUN_SCHEMA`` row whose compressed payload is ``numbers`` (one column per entry), then ``strings``."""
    payload = b"".join([numbers.astype("<i8").tobytes(), *strings])
    return (
        int(at),
        is_settled,
        numbers.shape[1],
        len(payload),
        pa.compress(payload, "zstd", asbytes=True),
    )


def _unpack_row(row: dict, numbers_per_entry: int) -> tuple[np.ndarray, bytes]:
    payload = pa.decompress(row["payload"], row["size"], "zstd", asbytes=True)
    numbers = np.frombuffer(payload, "<i8", numbers_per_entry * row["entries"])
    return numbers.reshape(numbers_per_entry, -1), payload[numbers.nbytes :]


def _encode_run(at: int, run: list[_Suffix]) -> tuple:
    strings, leads, *locations = zip(*run)
    lcps, tails = front_code(strings)
    numbers = np.array([lcps, *locations, list(map(len, tails)), list(map(len, leads))])
    return _pack_row(at, False, numbers, [*tails, *leads])


def _decode_run(row: dict) -> Iterator[Entry]:
    """Decode a run into entries, each carrying the remaining fields of its suffix."""
    numbers, strings = _unpack_row(row, 6)
    lcps, *locations = numbers[:4].tolist()
    parts = [
        strings[start:end]
        for start, end in pairwise(counts_to_offsets(numbers[4:].ravel()).tolist())
    ]
    return front_decode(lcps, parts[: len(lcps)], zip(parts[len(lcps) :], *locations))


def _group_by_common_prefix(
    suffix_array: Iterator[Entry], least: int
) -> Iterator[list[Entry]]:
    """Yield groups of two or more consecutive suffixes that share a prefix of ``least`` or more bytes."""
    group = []
    for entry in suffix_array:
        if entry[1] < least:
            if len(group) > 1:
                yield group
            group = []
        group.append(entry)
    if len(group) > 1:
        yield group


def _find_repeated_spans(
    group: list[Entry], length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the document ID, start and end of each repeat in a group of sorted suffixes.

    The group is split repeatedly where its reversed leads diverge. Within each subgroup, a suffix's longest match is
    with an adjacent suffix and the LCP array gives its length, which avoids comparing all pairs.
    """
    lcps = [entry[1] for entry in group]
    reversed_leads = [entry[2][0][::-1] for entry in group]
    pending = [range(len(group))]
    while pending:
        members = pending.pop()
        left_match_len = common_prefix(
            min(reversed_leads[i] for i in members),
            max(reversed_leads[i] for i in members),
        )
        adjacent_lcps = [
            0,
            *(min(lcps[prev + 1 : curr + 1]) for prev, curr in pairwise(members)),
            0,
        ]
        subgroups = defaultdict(list)
        for member, right_match_len in zip(
            members, map(max, adjacent_lcps, adjacent_lcps[1:])
        ):
            _, doc_id, position, _ = group[member][2]
            if left_match_len + right_match_len >= length:
                yield doc_id, position - left_match_len, position + right_match_len
            if (
                len(reversed_leads[member]) > left_match_len
                and len(reversed_leads[member]) + right_match_len >= length
            ):
                subgroups[reversed_leads[member][left_match_len]].append(member)
        pending.extend(subgroup for subgroup in subgroups.values() if len(subgroup) > 1)


def _remove_byte_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = TextBuffer.of(chunk["text"])
        spans = spans_from_arrow(chunk["spans"])
        columns = {
            "n_bytes": np.diff(texts.offsets),
            "spans": spans_to_arrow(*spans),
            "kept": remove_spans(texts, *spans),
        }
        yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})
