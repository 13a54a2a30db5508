"""Column expressions shared by the operators (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")
_TWO_POW_53 = float(2**53)


def is_finite(c: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(_INF))


def finite_or_false(c: Column) -> Column:
    """A boolean that treats null as false (a null predicate counts as a failure)."""
    return F.coalesce(c, F.lit(False))


def uniform(*parts: Column) -> Column:
    """A reproducible uniform number in (0, 1) hashed from the given columns.

    The top 53 bits of a 64-bit xxHash of the parts, centred in their cell.
    It depends only on the values, never on partitioning or task order.
    """
    bits = F.shiftrightunsigned(F.xxhash64(*parts), 11)
    return (bits.cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def half_even(c: Column) -> Column:
    """Round half to even, as Python's round() does."""
    return F.bround(c, 0)


def region_size(n: Column, fraction: Column) -> Column:
    """Kept candidates k = min(n, max(3, round_half_even(n * fraction)))."""
    return F.least(n.cast("int"), F.greatest(F.lit(3), half_even(n * fraction).cast("int")))


def all_finite(arr: Column) -> Column:
    """Every element of an array is non-null and finite."""
    return F.forall(arr, lambda x: is_finite(x))


def is_pair_matrix(arr: Column, rows: int = 3, cols: int = 2) -> Column:
    """A non-null array of `rows` non-null arrays of `cols` elements each."""
    return (
        arr.isNotNull()
        & (F.size(arr) == rows)
        & F.forall(arr, lambda inner: inner.isNotNull() & (F.size(inner) == cols))
    )


def ternary_xy(x2: Column, x3: Column) -> tuple[Column, Column]:
    """Barycentric composition to the plane of the ternary diagram."""
    return x2 + x3 / F.lit(2.0), x3 * F.lit(3.0 ** 0.5 / 2.0)
