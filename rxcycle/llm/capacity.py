"""Best-fit search over the free space of open sequences."""

from __future__ import annotations


class CapacityTree:
    """A segment tree over capacities that finds the smallest one in use that still fits."""

    def __init__(self, capacity: int) -> None:
        self._size = 1 << capacity.bit_length()
        self._used = [False] * (2 * self._size)

    def mark(self, free: int, used: bool) -> None:
        """Say whether any open sequence has exactly ``free`` places left."""
        at = free + self._size
        self._used[at] = used
        while at > 1:
            at //= 2
            self._used[at] = self._used[2 * at] or self._used[2 * at + 1]

    def best(self, need: int) -> int | None:
        """The smallest marked capacity of at least ``need``, or None."""
        at = need + self._size
        if self._used[at]:
            return need
        while at > 1:
            if at % 2 == 0 and self._used[at + 1]:
                at += 1
                while at < self._size:
                    at = 2 * at if self._used[2 * at] else 2 * at + 1
                return at - self._size
            at //= 2
        return None
