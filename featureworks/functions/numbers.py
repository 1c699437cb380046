"""Numeric expressions that treat null, NaN and infinity as missing values."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide, when

NOISE_FLOOR = 1e-9


def is_finite(number: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinity, and null for null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(number) < math.inf


def finite_or_null(number: Column, data_type: str = "double") -> Column:
    """Cast ``number`` to ``data_type``, replacing NaN and infinity with null."""
    number = number.cast(data_type)
    return when(is_finite(number), number)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if either operand is missing or ``denominator`` is zero."""
    return finite_or_null(
        try_divide(finite_or_null(numerator), finite_or_null(denominator))
    )


def without_noise(number: Column) -> Column:
    """Replace values small enough to be floating-point error with exactly 0."""
    return when(F.abs(number) < NOISE_FLOOR, 0.0).otherwise(number)


def dot(left: Column, right: Column, length: int) -> Column:
    """Return the double-precision dot product of two vectors, or null if either is null.

    The sum is unrolled because ``aggregate`` does not support code generation.
    """
    terms = [left[i].cast("double") * right[i] for i in range(length)]
    while len(terms) > 1:
        pair_sums = [a + b for a, b in zip(terms[::2], terms[1::2])]
        terms = pair_sums + terms[2 * len(pair_sums) :]
    return terms[0] if terms else lit(None).cast("double")


@dataclass(frozen=True)
class ScalerStats:
    """A column's fitted statistics. All are ``None`` if it had no finite values."""

    min_value: float | None
    max_value: float | None
    mean_value: float | None
    std_value: float | None

    def to_unit_range(self, number: Column) -> Column:
        """Min-max scale to 0..1 without clipping. A constant column maps to 0.5."""
        value_range = (
            None if self.min_value is None else self.max_value - self.min_value
        )
        return _rescale(number, self.min_value, value_range, constant=0.5)

    def to_z_score(self, number: Column) -> Column:
        """Standardize using the population standard deviation. A constant column maps to 0."""
        stddev = 0.0 if self.min_value == self.max_value else self.std_value
        return _rescale(number, self.mean_value, stddev, constant=0.0)


def _rescale(
    number: Column, offset: float | None, scale: float | None, constant: float
) -> Column:
    if offset is None:
        return lit(None).cast("double")
    number = number.cast("double")
    return when(is_finite(number), (number - offset) / scale if scale else constant)
