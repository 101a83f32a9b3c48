"""Front coding and k-way merging of sorted string runs (Bingmann, Sanders and Schimek, IPDPS 2020).

A run encodes each string as the length of its longest common prefix (LCP) with the previous string, the remaining
bytes, and a payload.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

Payload = TypeVar("Payload")

# Sentinel below any real LCP length, so an exhausted run loses every comparison.
_EXHAUSTED = -1


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Return the length of the longest common prefix. The first ``start`` bytes are assumed equal and skipped."""
    end = min(len(a), len(b))
    difference = int.from_bytes(a[start:end]) ^ int.from_bytes(b[start:end])
    return end - (difference.bit_length() + 7) // 8


def front_code(strings: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    previous = b""
    for string in strings:
        lcp = common_prefix(previous, string)
        yield lcp, string[lcp:]
        previous = string


def merge_runs(
    runs: Sequence[Iterable[tuple[int, bytes, Payload]]],
) -> Iterator[tuple[int, bytes, Payload]]:
    """Merge runs in sorted order, yielding the LCP length with the previous string, the decoded string and its payload.

    Each node of the loser tree stores the run that lost there, and ``lcps`` stores the LCP length between that run's
    head and the string that beat it. A new head replays the comparisons of the last emitted string, so both sides'
    LCPs are relative to that same string. The side with the longer LCP sorts first. Bytes are compared only on a
    tie, and only after the common prefix.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)
    heads = [b""] * num_runs
    lcps = [0] * num_runs
    payloads = [None] * num_runs

    def advance(run_idx: int) -> None:
        lcps[run_idx], remainder, payloads[run_idx] = next(
            iterators[run_idx], (_EXHAUSTED, b"", None)
        )
        heads[run_idx] = heads[run_idx][: lcps[run_idx]] + remainder

    def compare_heads(a: int, b: int) -> tuple[int, int]:
        """Return the winning and losing run indices, updating the loser's LCP length if needed."""
        if lcps[a] != lcps[b] or lcps[a] == _EXHAUSTED:
            return (a, b) if lcps[a] > lcps[b] else (b, a)
        lcp = common_prefix(heads[a], heads[b], lcps[a])
        winner, loser = (
            (a, b) if heads[a][lcp : lcp + 1] <= heads[b][lcp : lcp + 1] else (b, a)
        )
        lcps[loser] = lcp
        return winner, loser

    if not num_runs:
        return
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for run_idx in range(num_runs):
        advance(run_idx)
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1]
    while lcps[winner] != _EXHAUSTED:
        yield lcps[winner], heads[winner], payloads[winner]
        advance(winner)
        node = (num_runs + winner) // 2
        while node:
            winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2
