"""Column expressions for vectors.

A dense vector is an ``array<double>``. A sparse vector, used for widths in the thousands, is a
``map<int, double>`` from dimension to value. Dense vector arithmetic is unrolled per dimension,
because unrolled expressions support codegen while Spark's higher-order functions are interpreted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from docflock.kernels.blocks import SAFE_NORM_RANGE
from docflock.kernels.codebook import DISTANCE_EPSILON

DEFAULT_WIDTH = 50

# Above this width, an unrolled expression is too large for the JVM to compile efficiently.
_MAX_UNROLLED_WIDTH = 128


def is_sparse(table: DataFrame, column: str) -> bool:
    return isinstance(table.schema[column].dataType, MapType)


def get_validation_error(column: str, width: int) -> Column:
    """Return a dense vector's error code, or null if it has exactly ``width`` finite values."""
    vector = F.col(column)
    # array_contains returns null if the array has no NaN but does contain a null.
    has_nan = F.array_contains(vector, float("nan"))
    has_inf = (F.array_max(vector) == float("inf")) | (
        F.array_min(vector) == float("-inf")
    )
    return (
        F.when(vector.isNull(), "missing")
        .when(F.size(vector) != width, "wrong_length")
        .when(has_nan.isNull(), "null_entry")
        .when(has_nan | has_inf, "not_finite")
    )


def is_nonzero(column: Column | str) -> Column:
    """Return whether a dense vector has at least one nonzero element."""
    return (F.array_max(column) > 0) | (F.array_min(column) < 0)


def _dot_via_aggregate(left: Column | str, right: Column | str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def dot(left: str, right: str, width: int) -> Column:
    if width > _MAX_UNROLLED_WIDTH:
        return _dot_via_aggregate(left, right)
    return F.expr(
        " + ".join(f"`{left}`[{dim}] * `{right}`[{dim}]" for dim in range(width))
    )


def _max_abs(values: Column | str) -> Column:
    return F.greatest(F.array_max(values), -F.array_min(values))


def compute_scale_factor(values: Column | str) -> Column:
    """Return a power of two near an array's maximum absolute value, or 1 if none is nonzero.

    Dividing by it is exact, and prevents overflow and underflow when squaring any finite vector.
    """
    max_abs = _max_abs(values)
    exponent = F.least(F.floor(F.log2(max_abs)), F.lit(1023))
    return F.when(max_abs > 0, F.pow(F.lit(2.0), exponent)).otherwise(1.0)


def _rescale(column: str) -> Column:
    scales = F.array_repeat(compute_scale_factor(column), F.size(column))
    return F.zip_with(column, scales, lambda value, scale: value / scale)


def _is_in_safe_range(column: str) -> Column:
    return _max_abs(column).between(*SAFE_NORM_RANGE)


def norm(column: str, width: int) -> Column:
    """Compute the L2 norm of a dense vector, even if its squares would overflow or underflow."""
    rescaled = _rescale(column)
    stable_norm = compute_scale_factor(column) * F.sqrt(
        _dot_via_aggregate(rescaled, rescaled)
    )
    return F.when(
        _is_in_safe_range(column), F.sqrt(dot(column, column, width))
    ).otherwise(stable_norm)


def cosine_distance(left: str, right: str, width: int = DEFAULT_WIDTH) -> Column:
    """Compute the cosine distance of two dense vectors; null if either is null or all zeros."""
    norm_product = F.sqrt(dot(left, left, width)) * F.sqrt(dot(right, right, width))
    fast_cosine = F.try_divide(dot(left, right, width), norm_product)
    a, b = _rescale(left), _rescale(right)
    stable_cosine = F.try_divide(
        _dot_via_aggregate(a, b),
        F.sqrt(_dot_via_aggregate(a, a) * _dot_via_aggregate(b, b)),
    )
    return 1 - F.when(
        _is_in_safe_range(left) & _is_in_safe_range(right), fast_cosine
    ).otherwise(stable_cosine)


def snap_to_zero(distance: Column) -> Column:
    """Set distances below ``DISTANCE_EPSILON`` to exactly 0 to remove floating-point noise."""
    return F.when(distance < DISTANCE_EPSILON, 0.0).otherwise(distance)


def quantize_for_ranking(value: Column | str) -> Column:
    """Scale ``value`` by 1e9 and round it, so floating-point noise does not affect rankings."""
    return F.rint((F.col(value) if isinstance(value, str) else value) * 1e9)


def max_abs_difference(left: str, right: str, sparse: bool = False) -> Column:
    """Compute the maximum element-wise absolute difference (Chebyshev distance) of two vectors."""
    if not sparse:
        return F.array_max(F.zip_with(left, right, lambda x, y: F.abs(x - y)))
    zero = F.lit(0.0)
    abs_diffs = F.map_zip_with(
        left, right, lambda _, x, y: F.abs(F.nvl(x, zero) - F.nvl(y, zero))
    )
    return F.array_max(F.array_append(F.map_values(abs_diffs), zero))
