"""A SentencePiece vocabulary as a table of lattice edges.

In a unigram model any piece may follow any other, and the likeliest path wins. A BPE model has no likelihoods, but
its result is a path through the same lattice. A piece merged from a head and a tail ends a text just if the text
before the tail ends in that head, or in a piece that swallows the head only by a later merge. Pieces are numbered
so that those form one range, which becomes the edge's condition. Of the edges that meet theirs, the longest wins.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

# How SentencePiece writes a space, and how far below the least likely piece it scores an unknown character.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0


class Piece(NamedTuple):
    """An edge that is open if the best path to the end of its ``head`` ends in a ``number`` of the given range."""

    id: int | None
    score: float
    number: int = 0
    head: int = 0
    least: int = 0
    most: int = 2**31 - 1


class PieceModel(NamedTuple):
    """The ``pieces`` by their text, the ids that spell any other character byte by byte, and each id's bytes."""

    pieces: dict[str, Piece]
    byte_ids: list[int]
    surfaces: list[bytes]
    unknown: Piece

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file. It must be lossless: fall back on bytes, and change a text only by a leading space."""
        model = SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = " ﬁ  Á\t"
        if (
            not all(map(model.is_byte, byte_ids))
            or model.normalize(probe).replace(SPACE_MARK, " ") != f" {probe}"
        ):
            raise ValueError(f"{path} is not a lossless model")
        special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        scored = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): (
                piece_id,
                model.get_score(piece_id),
            )
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special)
        }
        # A BPE model stores the ranks of its merges where a unigram model has log probabilities.
        return cls.of(
            scored,
            byte_ids,
            by_merges=all(score.is_integer() for _, score in scored.values()),
        )

    @classmethod
    def of(
        cls,
        scored: Mapping[str, tuple[int, float]],
        byte_ids: Sequence[int],
        by_merges: bool,
    ) -> PieceModel:
        """A model from each piece's id and score."""
        pieces = (
            _build_bpe_pieces(scored)
            if by_merges
            else {text: Piece(*entry) for text, entry in scored.items()}
        )
        spelled = {piece_id: text.encode() for text, (piece_id, _) in scored.items()}
        spelled |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        unknown = Piece(
            None, min(piece.score for piece in pieces.values()) - UNKNOWN_PENALTY
        )
        surfaces = [spelled.get(piece_id, b"") for piece_id in range(max(spelled) + 1)]
        return cls(pieces, list(byte_ids), surfaces, unknown)

    def longest(self) -> int:
        """The most characters in a piece."""
        return max(map(len, self.pieces))

    def breaks(self) -> np.ndarray:
        """For every two bytes, read as a little-endian number, whether no piece and no character holds them."""
        is_break = np.ones((256, 256), bool)
        is_break[0x80:0xC0] = False
        for first, second in {
            pair for text in self.pieces for pair in pairwise(text.encode())
        }:
            is_break[second, first] = False
        return is_break.ravel()

    def best_path(self, word: str, longest: int) -> list[int]:
        """The Viterbi recurrence with back pointers, for a word too long to carry its paths through a fold."""
        best = [(0.0, 0, self.unknown)]
        for end in range(1, len(word) + 1):
            arrivals = []
            for start in range(max(end - longest, 0), end):
                piece = self.pieces.get(
                    word[start:end], self.unknown if start == end - 1 else None
                )
                if (
                    piece
                    and piece.least <= best[start + piece.head][2].number <= piece.most
                ):
                    arrivals.append((best[start][0] + piece.score, start, piece))
            best.append(max(arrivals, key=lambda arrival: arrival[0]))
        ids, end = [], len(word)
        while end:
            _, start, piece = best[end]
            ids += (
                [self.byte_ids[byte] for byte in word[start].encode()[::-1]]
                if piece.id is None
                else [piece.id]
            )
            end = start
        return ids[::-1]


def _find_last_merge(text: str, scores: Mapping[str, float]) -> list[str]:
    """What merging the characters of a piece leaves before the final step: two parts, if it can be formed at all."""
    parts = list(text)
    while len(parts) > 2:
        merges = [
            (-scores[pair], at)
            for at, pair in enumerate(map("".join, pairwise(parts)))
            if pair in scores
        ]
        if not merges:
            break
        _, at = min(merges)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


def _build_bpe_pieces(scored: Mapping[str, tuple[int, float]]) -> dict[str, Piece]:
    scores = {text: score for text, (_, score) in scored.items()}
    parts = {
        text: _find_last_merge(text, scores) for text in sorted(scores, key=scores.get)
    }
    ending_in = defaultdict(list)
    for text, halves in parts.items():
        if len(halves) == 2:
            ending_in[halves[1]].append(text)

    # Each piece is followed by all that end in it, those of late merges first.
    numbers, last_below = {}, {}

    def number(text: str) -> None:
        numbers[text] = len(numbers) + 1
        for longer in ending_in[text]:
            number(longer)
        last_below[text] = len(numbers)

    for character in (text for text in scores if len(text) == 1):
        number(character)

    pieces = {}
    for text, own in numbers.items():
        head = parts[text][0]
        if head == text:
            pieces[text] = Piece(scored[text][0], 0.0, own)
        elif head in numbers:
            merged_later = ending_in[head][
                : bisect_left(ending_in[head], scores[text], key=scores.get)
            ]
            most = last_below[merged_later[-1]] if merged_later else numbers[head]
            pieces[text] = Piece(
                scored[text][0], 0.0, own, len(head), numbers[head], most
            )
    return pieces
