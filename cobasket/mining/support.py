"""Minimum support thresholds for frequent itemsets."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from cobasket.functions.arithmetic import ceil_div, exact_product


@dataclass(frozen=True)
class MinSupport:
    """A threshold requiring both an absolute ``count`` and a relative ``share`` of all baskets.

    ``share`` is a Fraction to avoid floating-point errors at the boundary: ``25 * (7 / 25) > 7``.
    """

    count: int = 1
    share: Fraction = Fraction(0)

    def __post_init__(self) -> None:
        if not isinstance(self.count, int) or self.count < 1:
            raise ValueError(
                f"support must be a whole number of at least 1, not {self.count!r}"
            )
        if not isinstance(self.share, Fraction) or self.share < 0:
            raise ValueError(
                f"share must be a non-negative Fraction, not {self.share!r}"
            )

    @classmethod
    def one_in(cls, n: int, at_least: int = 1) -> "MinSupport":
        """Create a relative threshold of ``1 / n`` with a minimum of ``at_least`` baskets."""
        return cls(at_least, Fraction(1, n))

    def among(self, n_baskets: int) -> int:
        """Return the absolute support threshold for ``n_baskets`` baskets."""
        return max(self.count, math.ceil(self.share * n_baskets))

    def column(self, n_baskets: Column | str) -> Column:
        """Return the equivalent of :meth:`among` for a column of basket counts."""
        scaled = ceil_div(
            exact_product(n_baskets, self.share.numerator), self.share.denominator
        )
        return F.greatest(scaled, F.lit(self.count))
