"""Validation and normalisation of externally supplied vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflock.functions.vectors import (
    DEFAULT_WIDTH,
    get_validation_error,
    is_sparse,
    compute_scale_factor,
)


def usable_vectors(
    table: DataFrame, width: int = DEFAULT_WIDTH, column: str = "features"
) -> DataFrame:
    """Return the rows whose vector has exactly ``width`` finite values. Zero vectors are valid."""
    return table.filter(get_validation_error(column, width).isNull())


def find_invalid_vectors(
    table: DataFrame, width: int = DEFAULT_WIDTH, column: str = "features"
) -> DataFrame:
    """Return the rows rejected by ``usable_vectors``, with the validation error in ``reason``."""
    return table.withColumn("reason", get_validation_error(column, width)).filter(
        F.col("reason").isNotNull()
    )


def l2_normalize(vectors: DataFrame) -> DataFrame:
    """Scale ``features`` of any magnitude to unit L2 norm. Zero vectors are left unchanged."""
    sparse = is_sparse(vectors, "features")
    values = F.map_values("features") if sparse else F.col("features")
    scale = F.col("_scale")

    def divide_by_norm(sum_of_squares: Column) -> Column:
        norm = F.when(sum_of_squares > 0, F.sqrt(sum_of_squares)).otherwise(1.0)
        return F.transform(values, lambda value: value / scale / norm)

    def add_square(acc: Column, value: Column) -> Column:
        return acc + (value / scale) * (value / scale)

    normalized_values = F.aggregate(values, F.lit(0.0), add_square, divide_by_norm)
    normalized_features = (
        F.map_from_arrays(F.map_keys("features"), normalized_values)
        if sparse
        else normalized_values
    )
    with_scale_df = vectors.withColumn("_scale", compute_scale_factor(values))
    return with_scale_df.withColumn("features", normalized_features).drop("_scale")


def explode_vector(
    table: DataFrame, column: str, value_col: str = "value"
) -> DataFrame:
    """Explode a dense vector into one row per dimension, with columns ``dim`` and ``value_col``."""
    other_cols = [name for name in table.columns if name != column]
    # posexplode_outer stops the optimizer from adding a non-empty filter that recomputes the vector.
    return table.select(*other_cols, F.posexplode_outer(column).alias("dim", value_col))


def explode_positive_weights(vectors: DataFrame) -> DataFrame:
    """Return one (``dim``, ``weight``) row per positive weight in ``features``."""
    return explode_vector(vectors, "features", "weight").filter(F.col("weight") > 0)
