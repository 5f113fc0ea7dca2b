"""Allocate a budget across sources using exact arithmetic."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    budget: Fraction, weights: Sequence[Fraction], caps: Sequence[Fraction]
) -> list[Fraction]:
    """Allocate the budget by weight, redistributing any excess over a cap proportionally."""
    shares = [Fraction(0)] * len(weights)
    remaining_weight = sum(weights)
    nonzero_indices = (idx for idx, weight in enumerate(weights) if weight)
    for idx in sorted(nonzero_indices, key=lambda idx: caps[idx] / weights[idx]):
        shares[idx] = min(caps[idx], budget * weights[idx] / remaining_weight)
        budget -= shares[idx]
        remaining_weight -= weights[idx]
    return shares


def sainte_lague(
    votes: Sequence[Fraction], n_seats: int, limits: Sequence[int]
) -> list[int]:
    """Allocate seats by highest quotient ``votes / (2 * seats + 1)``; ties go to the lowest index.

    Each party is capped at its limit, so some seats may remain unallocated. Increasing ``n_seats``
    never reduces a party's allocation.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    # Rounding these shares allocates exactly the highest quotients and never over-allocates. This
    # leaves only about one seat per party to assign individually, regardless of n_seats.
    initial_seats = max(Fraction(0), n_seats - Fraction(len(votes), 2))
    seats = [
        min(
            limit,
            math.floor(party_votes * initial_seats / total_votes + Fraction(1, 2)),
        )
        for party_votes, limit in zip(votes, limits, strict=True)
    ]
    heap: list[tuple[Fraction, int]] = []

    def push_quotient(party: int) -> None:
        if votes[party] and seats[party] < limits[party]:
            heapq.heappush(
                heap, (-Fraction(votes[party]) / (2 * seats[party] + 1), party)
            )

    for party in range(len(votes)):
        push_quotient(party)
    n_remaining = n_seats - sum(seats)
    while n_remaining and heap:
        _, party = heapq.heappop(heap)
        seats[party] += 1
        n_remaining -= 1
        push_quotient(party)
    return seats
