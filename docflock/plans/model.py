"""The fitted model persisted for downstream jobs: IDF weights and centroids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docflock.functions.vectors import DEFAULT_WIDTH
from docflock.operators.features import IdfWeights
from docflock.storage import files


@dataclass(frozen=True)
class Model:
    """The IDF weights and centroids needed to assign new documents to clusters.

    ``centroids`` contains the (run_id, cluster_id, centroid) rows of a single run.
    """

    weights: IdfWeights
    centroids: DataFrame

    def write(self, folder: str) -> None:
        """Write the ``weights`` and ``centroids`` tables to ``folder``."""
        self.weights.save(self.centroids.sparkSession, f"{folder}/weights")
        self.centroids.write.parquet(f"{folder}/centroids")

    def save(self, folder: str) -> None:
        """Save the model atomically to a new folder, published only once both tables are written."""
        with files.publish(self.centroids.sparkSession, folder) as staging_path:
            self.write(staging_path)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, width: int = DEFAULT_WIDTH
    ) -> Model:
        files.require_path_exists(spark, folder, "the model")
        weights = IdfWeights.load(spark, f"{folder}/weights", width)
        return cls(weights, spark.read.parquet(f"{folder}/centroids"))
