"""SentencePiece encoding with a lattice built from DataFrame operations, and the matching decoder.

Texts are split into *words* at boundaries that no piece can span. The substrings of each distinct word are joined
to the piece table, the matches are grouped by word to form its lattice edges, and ``aggregate`` runs the Viterbi
algorithm over them.

A corpus has about fifty times more word occurrences than distinct words, so occurrences are never exploded into
rows. Each task dictionary-encodes its documents in *shards*: a shard stores its distinct words once, and represents
documents as *slots* (dictionary indices) until the token ids are resolved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode,
    first,
    get,
    inline,
    isnotnull,
    least,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructType

from luxfield.llm.arrays import counts_to_offsets, concat_ranges, find_runs
from luxfield.llm.piece_model import Piece, PieceModel
from luxfield.llm.texts import TextBuffer, iter_chunks, to_list_array
from luxfield.session import configure

# A shard is shuffled as compressed parts: its word dictionary, the slots of each chunk, and later the token ids.
SHARD_PART_SCHEMA = "shard long, kind byte, part binary"
WORDS, SLOTS, IDS = np.arange(3, dtype=np.int8)

# In-memory size at which a buffered shard is flushed.
SHARD_BYTES = 40 << 20

# ``aggregate`` copies its paths at every step. Longer words use ``PieceModel.best_path``, with the same result.
MAX_LATTICE_WORD_BYTES = 128

# Shard partitions that share one lattice per word. Salting beyond this bounds the shard list of a frequent word.
COHORT_PARTITIONS = 1024

# Slots are assigned by descending word frequency, and those below this value are stored in one byte.
RARE_SLOT_MARKER = 255

FIRST_NON_LATIN_1_CHAR = "\u0100"


def encode(
    docs: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize the full ``text`` of each row, returning the ``keep`` columns and ``token_ids``.

    The ids match the SentencePiece library, except that a literal U+2581 uses byte fallback instead of being
    treated as a space, so decoding always restores the text. A null or empty text yields no ids. Rows are encoded
    independently: null document ids and duplicate rows are preserved, and other columns are ignored.
    """
    spark = configure(docs.sparkSession)
    breaks = model.breaks()
    max_piece_length = model.longest()
    rows = docs.select(
        struct(*keep).alias("kept"), coalesce("text", lit("")).alias("text")
    )
    # Sort so that a retried task produces the same shards.
    rows = rows.sortWithinPartitions("text", col("kept").cast("string"))

    def assemble_shard(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _assemble_documents(
            pa.Table.from_batches(parts),
            lambda word: model.best_path(word, max_piece_length),
        )

    # Shards and words both expand many times over after being read, so their partitions must not be coalesced.
    partitions = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = rows.mapInArrow(
        lambda batches: _build_shards(batches, breaks), SHARD_PART_SCHEMA
    ).repartition(partitions, "shard")
    shard_words = shards.mapInArrow(
        _extract_lattice_words, "shard long, slot int, word string"
    )
    salt = pmod("shard", lit(partitions // COHORT_PARTITIONS + 1))
    shard_words = shard_words.withColumn(
        "lane", pmod(F.hash("word", salt), lit(partitions))
    )
    by_word = shard_words.repartitionById(partitions, "lane").groupBy("lane", "word")
    segmented = _segment_words(
        by_word.agg(collect_list(struct("shard", "slot")).alias("askers")), model
    )

    token_ids = segmented.select(inline("askers"), "ids").sortWithinPartitions(
        "shard", "slot"
    )
    token_ids = token_ids.mapInArrow(_pack_token_ids, SHARD_PART_SCHEMA).repartition(
        partitions, "shard"
    )
    schema = (
        StructType()
        .add("kept", rows.schema["kept"].dataType)
        .add("token_ids", ArrayType(IntegerType()))
    )
    return (
        shards.union(token_ids)
        .groupBy("shard")
        .applyInArrow(assemble_shard, schema)
        .select("kept.*", "token_ids")
    )


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of token ids to text.

    A null array decodes to an empty string. Null, unknown and control ids are skipped; invalid UTF-8 becomes U+FFFD.
    """
    # A piece may hold a partial character, so concatenate the bytes as Latin-1 before decoding them as UTF-8.
    surfaces = split(
        lit(
            FIRST_NON_LATIN_1_CHAR.join(
                piece.decode("latin-1") for piece in model.surfaces
            )
        ),
        FIRST_NON_LATIN_1_CHAR,
    )
    joined = coalesce(
        array_join(transform(token_ids, lambda token: get(surfaces, token)), ""),
        lit(""),
    )
    return make_valid_utf8(
        F.encode(regexp_replace(joined, "^ ", ""), "ISO-8859-1").cast("string")
    )


def _segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return each word's slot references (``askers``) and best-path ``ids``, preserving the ``lane`` partitioning."""
    columns = dict(zip(Piece._fields, map(list, zip(*model.pieces.values()))))
    schema = (
        "piece string, id int, score double, number int, head int, least int, most int"
    )
    pieces = words.sparkSession.createDataFrame(
        pa.table({"piece": list(model.pieces), **columns}), schema
    )

    word = col("word")
    start = col("start")
    end = col("end")
    substrings = (
        words.withColumns(
            {"serial": monotonically_increasing_id(), "length": length(word)}
        )
        .withColumn("start", explode(sequence(lit(0), col("length") - 1)))
        .withColumn(
            "end",
            explode(sequence(start + 1, least("length", start + model.longest()))),
        )
        .withColumn("piece", substr(word, start + 1, end - start))
    )
    # Broadcast the fixed-size vocabulary. Out-of-vocabulary characters still get an edge, for byte fallback.
    edges = substrings.join(broadcast(pieces), "piece", "left").filter(
        isnotnull("id") | (end == start + 1)
    )
    fields = [
        coalesce(name, lit(default)).alias(name)
        for name, default in model.unknown._asdict().items()
    ]
    word_metadata = when(end == 1, struct(word, "askers")).alias("asked")
    edges = edges.select(
        "serial", "lane", struct(end, start, *fields).alias("edge"), word_metadata
    )
    # Spark uses sort-based aggregation here, which is cheap because the edges are already ordered by ``serial``.
    lattices = edges.groupBy("serial", "lane").agg(
        collect_list("edge").alias("edges"),
        first("asked", ignorenulls=True).alias("asked"),
    )
    best = _viterbi(sort_array("edges"), edges.schema["edge"].dataType, model)
    return lattices.select(
        "asked.askers", _backtrack(best, col("asked.word"), model).alias("ids")
    )


def _viterbi(edges: Column, edge_type: DataType, model: PieceModel) -> Column:
    """Compute the best score and last edge for each position. ``edges`` must be sorted by end, longest first."""

    def make_state(score: Column, edge: Column) -> Column:
        return struct(score.alias("score"), edge.alias("edge"))

    def relax(best: Column, edge: Column) -> Column:
        score = best[edge["start"]]["score"] + edge["score"]
        number_at_head = best[edge["start"] + edge["head"]]["edge"]["number"]
        is_valid = (edge["head"] == 0) | (number_at_head >= edge["least"]) & (
            number_at_head <= edge["most"]
        )
        relaxed = when(
            (size(best) == edge["end"]) & is_valid,
            concat(best, array(make_state(score, edge))),
        )
        if any(piece.score for piece in model.pieces.values()):
            improved = concat(
                F.slice(best, 1, edge["end"]), array(make_state(score, edge))
            )
            relaxed = relaxed.when(score > get(best, edge["end"])["score"], improved)
        return relaxed.otherwise(best)

    return aggregate(
        edges, array(make_state(lit(0.0), lit(None).cast(edge_type))), relax
    )


def _backtrack(best: Column, word: Column, model: PieceModel) -> Column:
    """Backtrack from the last position and return the token ids on the best path."""
    byte_ids = split(lit(",".join(map(str, model.byte_ids))), ",").cast("array<int>")

    def to_byte_ids(character: Column) -> Column:
        hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
        return transform(
            hex_bytes, lambda byte: get(byte_ids, conv(byte, 16, 10).cast("int"))
        )

    def make_path(start: Column, ids: Column) -> Column:
        return struct(start.alias("start"), ids.alias("ids"))

    def prepend_edge(path: Column, state: Column) -> Column:
        edge = state["edge"]
        unknown_char = word.substr(edge["end"], lit(1))
        ids = when(isnotnull(edge["id"]), array(edge["id"])).otherwise(
            to_byte_ids(unknown_char)
        )
        return when(
            edge["end"] == path["start"],
            make_path(edge["start"], concat(ids, path["ids"])),
        ).otherwise(path)

    return aggregate(
        reverse(best), make_path(length(word), array().cast("array<int>")), prepend_edge
    )["ids"]


def _split_words(column: pa.Array, breaks: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Prefix each non-empty text with a space and split it, returning all words and each text's word offsets."""
    column = column.cast(pa.string())
    texts = TextBuffer.of(
        pc.if_else(
            pc.equal(column, ""), column, pc.binary_join_element_wise("", column, " ")
        )
    )
    is_boundary = np.zeros(texts.offsets[-1] + 1, bool)
    is_boundary[1:] = breaks.take(
        np.ndarray(texts.offsets[-1], "<u2", texts.data, strides=(1,))
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return texts.cut_at(boundaries), np.searchsorted(boundaries, texts.offsets)


def _build_shards(
    batches: Iterator[pa.RecordBatch], breaks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode a task's documents into shards, as rows of ``SHARD_PART_SCHEMA``."""
    shard_keys = (f"{TaskContext.get().partitionId()}/{index}" for index in count())
    buffered, buffered_bytes = [], 0
    for chunk in iter_chunks(batches):
        words, offsets = _split_words(chunk["text"], breaks)
        # Copy the passthrough columns so that the buffer they share with the texts can be freed.
        passthrough = chunk["kept"].take(np.arange(len(chunk)))
        buffered.append((encoded := words.dictionary_encode(), passthrough, offsets))
        buffered_bytes += encoded.nbytes + passthrough.nbytes
        if buffered_bytes >= SHARD_BYTES:
            yield _serialize_shard(next(shard_keys), *zip(*buffered))
            buffered, buffered_bytes = [], 0
    if buffered:
        yield _serialize_shard(next(shard_keys), *zip(*buffered))
    # Python workers are reused across tasks, and Arrow's allocator would otherwise retain the freed memory.
    buffered.clear()
    pa.default_memory_pool().release_unused()


def _serialize_shard(
    shard_key: str,
    words: Sequence[pa.Array],
    passthrough: Sequence[pa.Array],
    offsets: Sequence[np.ndarray],
) -> pa.RecordBatch:
    """Serialize a shard. Its id is a hash of its dictionary, so slots never resolve against a different dictionary.

    The hash includes ``shard_key`` (its input position), or all shards of one repeated text would skew to one task.
    """
    merged = pa.concat_arrays([part.dictionary for part in words]).dictionary_encode()
    counts = np.concatenate([np.bincount(part.indices.to_numpy()) for part in words])
    # Break frequency ties lexicographically, since adjacent words with a common prefix compress well.
    by_word = pc.sort_indices(merged.dictionary).to_numpy()
    by_frequency = by_word[
        np.argsort(
            -np.bincount(merged.indices.to_numpy(), counts)[by_word], kind="stable"
        )
    ]
    slots = np.argsort(by_frequency).astype(np.int32)[merged.indices.to_numpy()]
    dict_offsets = counts_to_offsets([len(part.dictionary) for part in words])

    parts = [
        _serialize_part(word=merged.dictionary.take(by_frequency).view(pa.string()))
    ]
    for encoded, dict_offset, columns, starts in zip(
        words, dict_offsets, passthrough, offsets
    ):
        parts.append(
            _serialize_part(
                kept=columns,
                **_encode_slots(
                    slots[dict_offset:][encoded.indices.to_numpy()], starts
                ),
            )
        )
    shard_id = int.from_bytes(
        hashlib.sha256(shard_key.encode() + parts[0]).digest()[:8], signed=True
    )
    kinds = np.where(np.arange(len(parts)) == 0, WORDS, SLOTS)
    return pa.record_batch(
        {"shard": [shard_id] * len(parts), "kind": kinds, "part": parts}
    )


def _encode_slots(slots: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode each slot as one byte, and store rare slots separately as int32, byte-shuffled to compress better."""
    is_rare = slots >= RARE_SLOT_MARKER
    rare = slots[is_rare].view(np.uint8).reshape(-1, 4).T.flatten().view(np.int32)
    common = np.minimum(slots, RARE_SLOT_MARKER).astype(np.uint8)
    return {
        "common": to_list_array(common, offsets),
        "rare": to_list_array(rare, counts_to_offsets(is_rare)[offsets]),
    }


def _decode_slots(part: pa.RecordBatch) -> np.ndarray:
    slots = part["common"].values.to_numpy().astype(np.int32)
    slots[slots == RARE_SLOT_MARKER] = (
        part["rare"]
        .values.to_numpy()
        .view(np.uint8)
        .reshape(4, -1)
        .T.flatten()
        .view(np.int32)
    )
    return slots


def _serialize_part(**columns: pa.Array) -> bytes:
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_part(part: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        part.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _iter_parts(
    rows: pa.RecordBatch | pa.Table, kind: np.int8
) -> Iterator[tuple[int, pa.RecordBatch]]:
    rows = rows.filter(pc.equal(rows["kind"], kind))
    for shard_id, part in zip(rows["shard"].to_pylist(), rows["part"]):
        yield shard_id, _deserialize_part(part)


def _fits_lattice(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() <= MAX_LATTICE_WORD_BYTES


def _extract_lattice_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_id, dictionary in _iter_parts(batch, WORDS):
            slots = np.flatnonzero(_fits_lattice(dictionary["word"])).astype(np.int32)
            words = dictionary["word"].take(slots)
            yield pa.record_batch(
                {"shard": np.full(len(slots), shard_id), "slot": slots, "word": words}
            )


def _pack_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts, counts = find_runs(batch["shard"].to_numpy())
        shard_slices = map(batch.slice, starts, counts)
        parts = pa.array(
            [
                _serialize_part(slot=rows["slot"], ids=rows["ids"])
                for rows in shard_slices
            ],
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "shard": batch["shard"].take(starts),
                "kind": np.full(len(parts), IDS),
                "part": parts,
            }
        )


def _resolve_slot_token_ids(
    shard: pa.Table, encode_long_word: Callable[[str], list[int]]
) -> pa.ListArray:
    """Return the token ids of each word in a shard's dictionary, in slot order."""
    _, dictionary = next(_iter_parts(shard, WORDS))
    id_parts = [part for _, part in _iter_parts(shard, IDS)]
    long_slots = np.flatnonzero(~_fits_lattice(dictionary["word"]))
    long_ids = pa.array(
        map(encode_long_word, dictionary["word"].take(long_slots).to_pylist()),
        pa.list_(pa.int32()),
    )
    slots = np.concatenate(
        [long_slots, *(part["slot"].to_numpy() for part in id_parts)]
    )
    if len(slots) != len(dictionary):
        raise RuntimeError("the documents changed while they were being encoded")
    return pa.concat_arrays([long_ids, *(part["ids"] for part in id_parts)]).take(
        np.argsort(slots)
    )


def _assemble_documents(
    shard: pa.Table, encode_long_word: Callable[[str], list[int]]
) -> Iterator[pa.RecordBatch]:
    """Replace a shard's slots with their token ids, one chunk of documents at a time."""
    lookup = _resolve_slot_token_ids(shard, encode_long_word)
    pa.default_memory_pool().release_unused()
    ids = lookup.values.to_numpy()
    starts = lookup.offsets.to_numpy()
    lengths = lookup.value_lengths().to_numpy()
    for _, part in _iter_parts(shard, SLOTS):
        slots = _decode_slots(part)
        offsets = part["common"].offsets.to_numpy()
        counts = lengths[slots]
        token_ids = to_list_array(
            ids[concat_ranges(starts[slots], counts)],
            counts_to_offsets(counts)[offsets],
        )
        yield pa.record_batch({"kept": part["kept"], "token_ids": token_ids})
