"""Front coding for sorted runs of strings, and a k-way merge using an LCP-aware loser tree.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). A run yields entries of
``(string, lcp, payload)``, where ``lcp`` is the length of the longest common prefix (LCP) with the previous string.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import Any

Entry = tuple[bytes, int, Any]

# Sentinel for an exhausted run. Its negative LCP makes it lose every comparison.
_END_OF_RUN: Entry = (b"", -1, None)


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, skipping the first ``known`` bytes, which are assumed to match."""
    end = min(len(one), len(other))
    if known == end or one[known] != other[known]:
        return known
    # Most strings differ within a few bytes, so compare those before converting the remainder to integers.
    for stop in (min(known + 16, end), end):
        if diff_bits := int.from_bytes(one[known:stop]) ^ int.from_bytes(
            other[known:stop]
        ):
            return stop - (diff_bits.bit_length() + 7) // 8
        known = stop
    return end


def front_code(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Front-code sorted strings, returning each one's LCP with the previous string and its remaining suffix."""
    lcps = [0, *map(common_prefix, strings, strings[1:])][: len(strings)]
    return lcps, [string[lcp:] for string, lcp in zip(strings, lcps)]


def front_decode(
    lcps: Iterable[int], suffixes: Iterable[bytes], payloads: Iterable[Any]
) -> Iterator[Entry]:
    """Decode a front-coded run into its entries."""
    string = b""
    for lcp, suffix, payload in zip(lcps, suffixes, payloads):
        string = string[:lcp] + suffix
        yield string, lcp, payload


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs into a single sorted run.

    Each node stores the loser of its comparison and the loser's LCP with the winner. Along the path of the last
    emitted string, all LCPs are relative to that string, as is the LCP of its successor. Of two strings, the one
    with the longer LCP sorts first, so bytes are compared only on a tie, starting after the common prefix.
    """
    num_runs = len(runs)
    if not num_runs:
        return
    heads = [next(run, _END_OF_RUN) for run in runs]
    losers = [None] * num_runs
    loser_lcps = [0] * num_runs

    def sift_up(winner: int) -> tuple[int, int] | None:
        lcp = heads[winner][1]
        node = (winner + num_runs) >> 1
        while node:
            opponent = losers[node]
            opponent_lcp = loser_lcps[node]
            if opponent is None:
                losers[node], loser_lcps[node] = winner, lcp
                return None
            if opponent_lcp > lcp:
                losers[node], loser_lcps[node], winner, lcp = (
                    winner,
                    lcp,
                    opponent,
                    opponent_lcp,
                )
            elif opponent_lcp == lcp >= 0:
                winner_key = heads[winner][0]
                opponent_key = heads[opponent][0]
                loser_lcps[node] = pair_lcp = common_prefix(
                    winner_key, opponent_key, lcp
                )
                if (
                    opponent_key[pair_lcp : pair_lcp + 1]
                    < winner_key[pair_lcp : pair_lcp + 1]
                ):
                    losers[node], winner = winner, opponent
            node >>= 1
        return winner, lcp

    # During initialization, each call stops at the first empty node, so only the last returns the overall winner.
    winner, lcp = [sift_up(run_idx) for run_idx in range(num_runs)][-1]
    while lcp >= 0:
        string, _, payload = heads[winner]
        yield string, lcp, payload
        heads[winner] = next(runs[winner], _END_OF_RUN)
        winner, lcp = sift_up(winner)
