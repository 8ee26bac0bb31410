"""Jaccard threshold bounds, in integer arithmetic so pairs exactly at the threshold still match."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column

Sizes = int | np.ndarray


@dataclass(frozen=True)
class JaccardThreshold:
    """Two sets match if their intersection is at least ``shared / total`` of their union."""

    shared: int
    total: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        """Create a threshold from a decimal similarity such as 0.8."""
        ratio = Fraction(similarity).limit_denominator(1_000_000)
        if not 0 < ratio <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        return cls(ratio.numerator, ratio.denominator)

    def matches(self, left: set, right: set) -> bool:
        """Return whether two sets meet the threshold. Empty sets never match."""
        overlap = len(left & right)
        union = len(left) + len(right) - overlap
        return overlap > 0 and overlap * self.total >= union * self.shared

    def allows[T: (np.ndarray, Column)](self, distance: T, left: T, right: T) -> T:
        """Return whether sets of these sizes can match with symmetric difference ``distance``."""
        return distance * (self.total + self.shared) <= (left + right) * (
            self.total - self.shared
        )

    def least_partner(self, size: Sizes) -> Sizes:
        """Return the minimum size (also the minimum overlap) needed to match a set of ``size``."""
        return -(-size * self.shared // self.total)

    def largest_partner(self, size: Sizes, overlap: Sizes) -> Sizes:
        """Return the maximum set size that matches a set of ``size`` with exactly this overlap."""
        return overlap * (self.total + self.shared) // self.shared - size

    def most_distance(self, size: Sizes) -> Sizes:
        """Return a match's maximum symmetric difference if the smaller set is at most ``size``."""
        return size * (self.total - self.shared) // self.shared
