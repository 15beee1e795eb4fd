"""Update centroids incrementally from the feed, one day at a time, without a full refit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docflock.functions.time import utc_day_number
from docflock.functions.vectors import is_nonzero, is_sparse
from docflock.operators.assignment import assign_clusters
from docflock.operators.centroids import compute_mean_vectors
from docflock.plans.model import Model
from docflock.storage import files
from docflock.storage.versions import VersionStore
from docflock.streaming.feed import vectorize_feed, read_feed
from docflock.streaming.runner import TriggerOptions


class OnlineCentroids:
    """Running means of the posts assigned to each centroid, updated per UTC day.

    Every centroid starts with mass 1. A day's posts are assigned using the centroids from before
    that day, and each centroid becomes the mass-weighted mean of itself and its new posts.

    Batches need not align with days. Each batch partitions its deduplicated changes by the date of
    ``logged_at`` and incrementally updates the running means of its earliest day, which is usually
    the only work needed. Any later days are then stale and are recomputed in chronological order.
    Each day's means are versioned by batch ID, so a replayed batch is never double-counted.
    """

    def __init__(self, spark: SparkSession, model: Model, output: str):
        self.spark = spark
        self.model = model
        self.output = output
        self._layout = model.centroids.schema["centroid"].dataType.simpleString()

    def follow(
        self, feed: str, trigger: TriggerOptions = TriggerOptions()
    ) -> StreamingQuery:
        day = utc_day_number("logged_at").alias("day")
        vectors = vectorize_feed(
            read_feed(self.spark, feed, trigger), self.model.weights, day
        )
        return trigger.start(
            self.spark, vectors.writeStream.foreachBatch(self._absorb), self.output
        )

    def centroids(self, before_day: int | None = None) -> DataFrame:
        """Return the latest (cluster_id, mass, centroid) rows, optionally before a day number."""
        partition_names = files.list_names(self.spark, f"{self.output}/centroids")
        for day in sorted(_parse_day_partitions(partition_names), reverse=True):
            snapshots = self._states(day)
            if (
                before_day is None or day < before_day
            ) and snapshots.latest() is not None:
                schema = f"cluster_id bigint, mass bigint, centroid {self._layout}"
                return self.spark.read.schema(schema).parquet(
                    snapshots.path(snapshots.latest())
                )
        initial_mass = F.lit(1).cast("bigint").alias("mass")
        return self.model.centroids.select("cluster_id", initial_mass, "centroid")

    def _states(self, day: int) -> VersionStore:
        """Return the store of end-of-day centroids, with a version per batch that updated them."""
        return VersionStore(self.spark, f"{self.output}/centroids/day={day}")

    def _arrivals(self, day: int) -> VersionStore:
        """Return the store of vectors for ``day``, with a version per batch that added any."""
        return VersionStore(self.spark, f"{self.output}/vectors/day={day}")

    def _absorb(self, vectors: DataFrame, batch_id: int) -> None:
        batch_days = self._file_by_day(vectors, batch_id)
        for day in sorted(
            _parse_day_partitions(
                files.list_names(self.spark, f"{self.output}/vectors")
            )
        ):
            if (
                not batch_days
                or day < min(batch_days)
                or self._states(day).latest() == batch_id
            ):
                continue
            if day == min(batch_days):
                centroids_df = self.centroids(before_day=day + 1)
                batch_ids = [batch_id]
            else:
                centroids_df = self.centroids(before_day=day)
                batch_ids = self._arrivals(day).numbers()
            with self._states(day).commit(batch_id) as staging_path:
                self._advance(centroids_df, day, batch_ids).write.parquet(staging_path)

    def _file_by_day(self, vectors: DataFrame, batch_id: int) -> list[int]:
        staging_path = files.make_staging_path(f"{self.output}/inbox/batch")
        vectors.write.partitionBy("day").parquet(staging_path)
        days = _parse_day_partitions(files.list_names(self.spark, staging_path))
        for day in days:
            target_path = self._arrivals(day).path(batch_id)
            if not files.exists(self.spark, target_path):
                files.rename(self.spark, f"{staging_path}/day={day}", target_path)
        return days

    def _advance(
        self, centroids_df: DataFrame, day: int, batch_ids: list[int]
    ) -> DataFrame:
        """Update the means in ``centroids_df`` with the vectors for ``day`` from ``batch_ids``."""
        width = self.model.weights.width
        sparse = is_sparse(centroids_df, "centroid")
        reader = self.spark.read.schema(f"features {self._layout}")
        vectors = reader.parquet(*map(self._arrivals(day).path, batch_ids))
        assigned_df = assign_clusters(
            vectors.filter(
                is_nonzero(F.map_values("features") if sparse else "features")
            ),
            self.centroids(before_day=day).withColumn("run_id", F.lit(0)),
            width,
        )
        new_means_df = compute_mean_vectors(
            assigned_df, ["cluster_id"], width
        ).withColumnRenamed("centroid", "mean")
        mass, size = F.col("mass"), F.col("cluster_size")

        def weighted_mean(old: Column, new: Column) -> Column:
            return (mass * F.zeroifnull(old) + size * F.zeroifnull(new)) / (mass + size)

        if sparse:
            updated_centroid = F.map_zip_with(
                "centroid", "mean", lambda _, old, new: weighted_mean(old, new)
            )
        else:
            updated_centroid = F.zip_with("centroid", "mean", weighted_mean)
        return (
            centroids_df.join(new_means_df, "cluster_id", "left")
            .withColumn("centroid", F.coalesce(updated_centroid, "centroid"))
            .select(
                "cluster_id",
                (mass + F.coalesce(size, F.lit(0))).alias("mass"),
                "centroid",
            )
        )


def _parse_day_partitions(names: list[str]) -> list[int]:
    return [int(name.removeprefix("day=")) for name in names if name.startswith("day=")]
