"""Helpers for multi-index hashing over 64-bit codes (Norouzi, Punjani and Fleet 2012)."""

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_BITS = 64


class Segment(NamedTuple):
    """A ``width``-bit slice of a code starting at bit ``shift``, probed within Hamming ``radius`` (-1: not probed)."""

    shift: int
    width: int
    radius: int

    def of(self, code: Column) -> Column:
        """Extract this segment's value from ``code``."""
        return F.shiftrightunsigned(code, self.shift).bitwiseAND((1 << self.width) - 1)


def split_into_segments(num_segments: int, max_distance: int) -> list[Segment]:
    """Split the code so that any two codes within ``max_distance`` are within the radius of at least one segment.

    Exceeding every radius requires ``radius + 1`` differing bits per segment, which sums to ``max_distance + 1``.
    """
    if not 2 <= num_segments <= CODE_BITS or max_distance < 0:
        raise ValueError(
            f"Codes need 2 to {CODE_BITS} segments and a distance of 0 or more."
        )
    bounds = [CODE_BITS * i // num_segments for i in range(num_segments + 1)]
    return [
        Segment(
            bounds[i], bounds[i + 1] - bounds[i], (max_distance - i) // num_segments
        )
        for i in range(num_segments)
    ]


def hamming_ball_masks(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``radius`` bits set, in order of increasing Hamming weight."""
    return [
        sum(1 << bit for bit in bits)
        for weight in range(min(radius, width) + 1)
        for bits in combinations(range(width), weight)
    ]
