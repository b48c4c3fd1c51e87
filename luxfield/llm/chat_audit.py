"""Digests of formatted conversations, used to verify that formatting is lossless and the loss mask is correct."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    concat_ws,
    length,
    lit,
    size,
    transform,
)

from luxfield.llm.chat import (
    find_split_conversations,
    format_chats,
    decode_chats,
    read_bpe_ranks,
)
from luxfield.llm.vocabularies import vocabulary_path
from luxfield.operators.keyed import missing_from, present_in
from luxfield.session import materialize

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def audit_chats(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all conversations and return one ``DIGEST_SCHEMA`` row per conversation.

    ``turns_sha256`` hashes every turn's role and text, each followed by a newline; ``loss_sha256`` hashes the text
    included in the loss. Nulls and duplicates are handled as in ``format_chats``.

    Hashing is order-dependent, so the sequences of a split conversation are shuffled into one partition and
    streamed in order. All other conversations are hashed without an extra shuffle.
    """
    ranks = read_bpe_ranks(vocabulary_path(VOCABULARY_FILE, tokenizer_dir))
    turns = turns.select("conv_id", "turn", "role", "text")
    split_ids_df = materialize(find_split_conversations(turns))
    unsplit_df, split_df = (
        _round_trip_chats(join_fn(turns, split_ids_df, ["conv_id"]), ranks)
        for join_fn in (missing_from, present_in)
    )
    sorted_df = split_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("block"), "part"
    )
    return unsplit_df.unionByName(sorted_df).mapInArrow(_digest_batches, DIGEST_SCHEMA)


def _round_trip_chats(turns: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return decode_chats(format_chats(turns, ranks), ranks).withColumns(
        {
            "transcript": array_join(lines, ""),
            "turns": size("turns"),
            "formatted": length("formatted"),
        }
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sequences = (row for batch in batches for row in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(sequences, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, 10_000)):
        batch = pa.RecordBatch.from_pylist(rows)
        yield batch.set_column(0, "conv_id", batch["conv_id"].cast(pa.int64()))


def _digest_conversation(conv_id: int | None, sequences: Iterator[dict]) -> dict:
    transcript_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for sequence in sequences:
        transcript_hash.update(sequence["transcript"].encode())
        loss_hash.update(sequence["learned"].encode())
        n_turns += sequence["turns"]
        loss_chars += len(sequence["learned"])
        formatted_chars += sequence["formatted"]
    return {
        "conv_id": conv_id,
        "n_turns": n_turns,
        "turns_sha256": transcript_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
