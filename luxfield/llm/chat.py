"""Convert conversations to token sequences with a loss mask, applying the chat template at the token level.

Each text is tokenized separately, and template markers are inserted as special token ids. As a result, no token
spans two turns, the mask can be derived from segment lengths, and input text can never produce a special token.
Literal markers in the text are also escaped, so the decoded sequence is unambiguous too::

    <s>[SYS]Be brief.[/SYS][INST]What does <\\/s> do?[/INST][REPLY]It ends a reply.</s>[ROLE]tool[TURN]42[/TURN]
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, ceil, coalesce, col, count, floor, lit

from luxfield.llm.arrays import counts_to_offsets, find_runs
from luxfield.llm.texts import to_list_array
from luxfield.session import configure

# Chat template. Marker ids follow the vocabulary ids, in this order. Any other role is encoded by name.
BOS_TOKEN = "<s>"
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
NAMED_ROLE = "[ROLE]"
NAMED_TURN = ("[TURN]", "[/TURN]")
MARKERS = (
    BOS_TOKEN,
    *(marker for pair in TURN_MARKERS.values() for marker in pair),
    NAMED_ROLE,
    *NAMED_TURN,
)
LOSS_ROLE = "assistant"

# Escaping inserts a backslash after a marker's first character, even if the marker is already escaped.
_ESCAPE_POINT = re.compile(
    "|".join(rf"{re.escape(m[0])}(?=\\*{re.escape(m[1:])})" for m in MARKERS)
)
_ESCAPED = re.compile(
    "|".join(rf"{re.escape(m[0])}\\(?=\\*{re.escape(m[1:])})" for m in MARKERS)
)

# Pre-tokenization pattern for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The encoder cannot handle arbitrarily long words, so chunk its input, splitting before a space where possible.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,8192}\Z|.{0,8191}\S(?= )|.{8192}", re.DOTALL)

MAX_TURNS = 256
BATCH_TOKENS = 1 << 19
SEQUENCE_KEY_SCHEMA = "conv_id long, block long, part int"


def escape_markers(text: str) -> str:
    """Escape all template markers in ``text``."""
    return _ESCAPE_POINT.sub(lambda match: match[0] + "\\", text)


def unescape_markers(text: str) -> str:
    """Reverse ``escape_markers``."""
    return _ESCAPED.sub(lambda match: match[0][0], text)


def read_bpe_ranks(path: str) -> dict[bytes, int]:
    """Read a byte-level BPE vocabulary from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }


class ChatCodec:
    """Encodes conversation turns as token ids and decodes them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.first_reserved = max(ranks.values()) + 1
        self.reserved = {
            marker: self.first_reserved + index for index, marker in enumerate(MARKERS)
        }
        self.encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.reserved,
        )

    def assemble(
        self, turns: Iterable[tuple[str, str]], learn_stop: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``(role, text)`` turns and return the token ids and loss mask."""
        segments, loss_segments = [[self.reserved[BOS_TOKEN]]], []
        for role, text in turns:
            if role not in TURN_MARKERS:
                segments += [self.reserved[NAMED_ROLE]], self._encode(role)
            start_marker, end_marker = TURN_MARKERS.get(role, NAMED_TURN)
            segments += (
                [self.reserved[start_marker]],
                self._encode(text),
                [self.reserved[end_marker]],
            )
            if role == LOSS_ROLE:
                loss_segments.append(len(segments) - 2)
        offsets = counts_to_offsets([len(segment) for segment in segments])
        loss_segments = np.array(loss_segments, np.int64)
        mask_deltas = np.zeros(offsets[-1] + 1, np.int8)
        mask_deltas[offsets[loss_segments]] += 1
        mask_deltas[offsets[loss_segments + 1 + learn_stop]] -= 1
        return (
            np.concatenate([np.array(segment, np.int32) for segment in segments]),
            np.cumsum(mask_deltas[:-1]) > 0,
        )

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode token ids into the ``(role, text)`` turns passed to ``assemble``."""
        role_by_marker = {
            self.reserved[start_marker]: role
            for role, (start_marker, _) in TURN_MARKERS.items()
        }
        turns, custom_role = [], ""
        for marker, *content in map(
            np.ndarray.tolist,
            np.split(ids, np.flatnonzero(ids >= self.first_reserved))[1:],
        ):
            if marker == self.reserved[NAMED_ROLE]:
                custom_role = self._decode(content)
            elif marker in role_by_marker or marker == self.reserved[NAMED_TURN[0]]:
                turns.append(
                    (role_by_marker.get(marker, custom_role), self._decode(content))
                )
        return turns

    def learned_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return the unescaped text of the tokens included in the loss."""
        return "".join(
            self._decode(ids[start : start + length].tolist())
            for start, length in zip(*find_runs(mask))
            if mask[start]
        )

    def _encode(self, text: str) -> list[int]:
        return [
            token
            for chunk in _TEXT_CHUNK_PATTERN.findall(escape_markers(text))
            for token in self.encoding.encode_ordinary(chunk)
        ]

    def _decode(self, ids: list[int]) -> str:
        return unescape_markers(self.encoding.decode(ids))


def format_chats(
    turns: DataFrame,
    ranks: dict[bytes, int],
    max_turns: int = MAX_TURNS,
    learn_stop: bool = False,
) -> DataFrame:
    """Tokenize rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``token_ids`` and a ``loss_mask``.

    The loss includes assistant text and, with ``learn_stop``, the stop token after each reply. A conversation is
    split into a new sequence every ``max_turns`` turn numbers (``block``) or rows (``part``), so very long
    conversations are distributed across tasks without truncation.

    A null text or role is treated as an empty string. Rows are ordered by turn (nulls last), then role and text;
    duplicates are preserved. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    configure(turns.sparkSession)

    def iter_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        codec = ChatCodec(ranks)
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for key, block_rows in groupby(rows, itemgetter(0, 1)):
            for part, part_turns in enumerate(
                iter(lambda: [row[2:] for row in islice(block_rows, max_turns)], [])
            ):
                yield *key, part, *codec.assemble(part_turns, learn_stop)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, token_count = [], 0
        for sequence in iter_sequences(batches):
            buffer.append(sequence)
            token_count += len(sequence[-1])
            if token_count >= BATCH_TOKENS:
                yield _to_record_batch(buffer)
                buffer, token_count = [], 0
        if buffer:
            yield _to_record_batch(buffer)

    filled_columns = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    keyed_df = turns.select(
        col("conv_id").cast("long").alias("conv_id"),
        _turn_block_index(max_turns),
        "turn",
        *filled_columns,
    )
    sorted_df = keyed_df.repartition("conv_id", "block").sortWithinPartitions(
        *map(asc_nulls_last, keyed_df.columns)
    )
    return sorted_df.drop("turn").mapInArrow(
        encode_batches,
        f"{SEQUENCE_KEY_SCHEMA}, token_ids array<int>, loss_mask array<boolean>",
    )


def find_split_conversations(turns: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Return the ``conv_id`` of each conversation that ``format_chats`` splits into multiple sequences."""
    blocks_df = turns.groupBy("conv_id", _turn_block_index(max_turns)).agg(
        ceil(count("*") / max_turns).alias("parts")
    )
    return (
        blocks_df.groupBy("conv_id")
        .agg(F.sum("parts").alias("parts"))
        .filter(col("parts") > 1)
        .drop("parts")
    )


def decode_chats(sequences: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode each sequence's token ids and loss mask into ``turns``, ``learned`` text and ``formatted`` text."""
    turns_type = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChatCodec(ranks)
        for batch in batches:
            ids, masks = (
                [np.asarray(row.values) for row in batch[name]]
                for name in ("token_ids", "loss_mask")
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("conv_id", "block", "part")},
                    "turns": pa.array(map(codec.turns, ids), turns_type),
                    "learned": pa.array(
                        map(codec.learned_text, ids, masks), pa.string()
                    ),
                    "formatted": pa.array(
                        [codec.encoding.decode(row.tolist()) for row in ids],
                        pa.string(),
                    ),
                }
            )

    schema = f"{SEQUENCE_KEY_SCHEMA}, turns array<struct<role: string, text: string>>, learned string, formatted string"
    return sequences.select(
        "conv_id", "block", "part", "token_ids", "loss_mask"
    ).mapInArrow(decode_batches, schema)


def _turn_block_index(max_turns: int) -> Column:
    return floor(col("turn") / max_turns).alias("block")


def _to_record_batch(sequences: list[tuple]) -> pa.RecordBatch:
    conv_ids, blocks, parts, token_ids, masks = zip(*sequences)
    offsets = counts_to_offsets([len(row) for row in token_ids])
    return pa.record_batch(
        {
            "conv_id": pa.array(conv_ids, pa.int64()),
            "block": pa.array(blocks, pa.int64()),
            "part": pa.array(parts, pa.int32()),
            "token_ids": to_list_array(np.concatenate(token_ids), offsets),
            "loss_mask": to_list_array(np.concatenate(masks), offsets),
        }
    )
