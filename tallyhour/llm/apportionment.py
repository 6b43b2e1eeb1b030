"""Apportionment for source mixing: proportional targets per source, and integer block counts to meet them."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap. What does not fit stays unallocated."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: caps[i] / weights[i],
    ):
        shares[i] = min(Fraction(caps[i]), total * weights[i] / remaining_weight)
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def allocate_sainte_lague(votes: Sequence[Fraction | int], n_seats: int) -> list[int]:
    """Assign each seat to the highest quotient ``votes / (2 * seats + 1)``, breaking ties by lowest index.

    Increasing ``n_seats`` never reduces any party's allocation. Guaranteed seats are assigned up front, so the
    running time does not grow with ``n_seats``.
    """
    if not any(votes):
        return [0] * len(votes)
    seats_per_vote = max(n_seats - Fraction(len(votes), 2), Fraction(0)) / sum(votes)
    seats = [math.floor(count * seats_per_vote + Fraction(1, 2)) for count in votes]

    def heap_entry(party: int) -> tuple[Fraction, int]:
        return -Fraction(votes[party], 2 * seats[party] + 1), party

    heap = sorted(map(heap_entry, range(len(votes))))
    for _ in range(n_seats - sum(seats)):
        winner = heap[0][1]
        seats[winner] += 1
        heapq.heapreplace(heap, heap_entry(winner))
    return seats
