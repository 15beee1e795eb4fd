"""Upserts into a Parquet table, with one aggregation per batch and an atomic rename to commit."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflock.storage import files
from docflock.storage.scratch import store
from docflock.storage.versions import VersionStore

_LAYER_MANIFEST_FILE = "_layers.json"

ExtraTableWriter = Callable[[str, DataFrame], None]


class _Layer(NamedTuple):
    """Manifest entry for a version subfolder with unique keys. ``partitions`` is a power of two."""

    version: int
    name: str
    rows: int
    partitions: int


class KeyedTable:
    """A versioned table that resolves each ``key`` to the row with the highest ``order_by``.

    Each version adds a layer containing only the changed rows. A layer is compacted with the
    newer ones once they hold as many rows as it does, so the layer count stays small and a row is
    rewritten only when its layer doubles. Layers are hash-partitioned by key, targeting about
    ``rows_per_partition`` rows each, and a merge reads only the partitions containing its keys.

    Deletes are stored as tombstones flagged by ``is_deleted``, so that an older, late-arriving
    change cannot restore a deleted key. ``schema`` must include that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        order_by: Sequence[str],
        rows_per_partition: int = 250_000,
    ):
        self.spark = spark
        self.versions = VersionStore(spark, folder)
        self.key = list(key)
        self.order_by = list(order_by)
        self.rows_per_partition = rows_per_partition
        self._reader = spark.read.schema(schema)
        self._schema = self._reader.parquet().schema
        self._values = [name for name in self._schema.names if name not in key]

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def create(
        self, df: DataFrame | None = None, also: ExtraTableWriter | None = None
    ) -> None:
        """Write the first version from ``df``, which must have unique keys, or create it empty.

        ``also`` is a callback that receives the new version's staging folder and rows, and may
        write additional data in the same commit.
        """
        df = (
            self._reader.parquet()
            if df is None
            else df.select(*self.key, *self._values)
        )
        self._commit(0, [], df, also)

    def merge(
        self,
        changes_df: DataFrame,
        replaced_cols: Sequence[str] = (),
        also: ExtraTableWriter | None = None,
    ) -> DataFrame:
        """Upsert the changes that are newer than the stored rows, and return those applied.

        Each returned row has an ``operation`` (insert, update or delete) and a ``replaced`` struct
        with the ``replaced_cols`` of the row it supersedes. The merge is idempotent and atomic:
        a replayed batch applies no changes, and an interrupted merge commits nothing. See
        ``create`` for ``also``.
        """
        latest_version = self._latest()
        columns = [*self.key, *self._values]
        required_cols = list(
            dict.fromkeys([*self.order_by, "is_deleted", *replaced_cols])
        )
        existing_df = self._history(changes_df).select(*self.key, *required_cols)
        candidates_df = changes_df.select(
            *columns, F.lit(True).alias("_incoming")
        ).unionByName(
            existing_df.withColumn("_incoming", F.lit(False)), allowMissingColumns=True
        )
        sort_key = F.struct(*self.order_by)
        is_incoming = F.col("_incoming")
        paired_df = candidates_df.groupBy(*self.key).agg(
            F.max_by(F.struct(*self._values), F.when(is_incoming, sort_key)).alias(
                "new"
            ),
            F.max_by(F.struct(*required_cols), F.when(~is_incoming, sort_key)).alias(
                "old"
            ),
        )
        was_present = ~F.col("old.is_deleted")
        operation = (
            F.when(F.col("new.is_deleted"), "delete")
            .when(was_present, "update")
            .otherwise("insert")
        )
        is_newer = F.col("old").isNull() | (self._rank_of("new") > self._rank_of("old"))
        applied_df = paired_df.filter(is_newer).select(
            *self.key,
            "new.*",
            operation.alias("operation"),
            F.when(was_present, F.col("old")).alias("replaced"),
        )
        self._commit(latest_version + 1, self._layers(latest_version), applied_df, also)
        changes_path = f"{self.versions.path(latest_version + 1)}/changes"
        return self.spark.read.schema(applied_df.schema).parquet(changes_path)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the non-deleted rows as of ``version``, which defaults to the latest."""
        base_layer, *delta_layers = self._layers(
            self._latest() if version is None else version
        )
        delta_df = self._scan(delta_layers)
        unchanged_df = self._scan([base_layer]).join(
            delta_df.select(*self.key), self.key, "left_anti"
        )
        return _drop_tombstones(unchanged_df.unionByName(self._newest(delta_df)))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, reading only their partitions."""
        return _drop_tombstones(self._newest(self._history(keys_df)))

    def version_path(self, version: int | None = None) -> str:
        return self.versions.path(self._latest() if version is None else version)

    def _latest(self) -> int:
        latest_version = self.versions.latest()
        if latest_version is None:
            raise FileNotFoundError(f"there is no table in {self.versions.folder}")
        return latest_version

    def _rank_of(self, struct_col: str) -> Column:
        return F.struct(
            *(F.col(struct_col)[name].alias(name) for name in self.order_by)
        )

    def _partition(self, count: int) -> Column:
        key_cols = (F.col(name).cast(self._schema[name].dataType) for name in self.key)
        return F.pmod(F.xxhash64(*key_cols), F.lit(count)).alias("part")

    def _layers(self, version: int) -> list[_Layer]:
        manifest = files.read_text(
            self.spark, f"{self.versions.path(version)}/{_LAYER_MANIFEST_FILE}"
        )
        return [_Layer(*entry) for entry in json.loads(manifest)]

    def _scan(
        self, layers: Sequence[_Layer], partition_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read ``layers``, optionally pruned to ``partition_ids``.

        The IDs follow the numbering of the layer with the most partitions.
        """
        paths = []
        for layer in layers:
            folder = f"{self.versions.path(layer.version)}/{layer.name}"
            if partition_ids is None or layer.partitions == 1:
                paths.append(folder)
            else:
                partition_paths = {
                    f"{folder}/part={part_id % layer.partitions}"
                    for part_id in partition_ids
                }
                paths += [
                    path for path in partition_paths if files.exists(self.spark, path)
                ]
        return self._reader.parquet(*paths, recursiveFileLookup=True)

    def _history(self, keys_df: DataFrame) -> DataFrame:
        """Return all stored rows for the keys in ``keys_df``, including superseded ones."""
        layers = self._layers(self._latest())
        keys_df = keys_df.select(*self.key).distinct()
        max_partitions = max(layer.partitions for layer in layers)
        partition_ids = None
        if max_partitions > 1:
            partitions_df = keys_df.select(self._partition(max_partitions)).distinct()
            partition_ids = [row.part for row in partitions_df.collect()]
        return self._scan(layers, partition_ids).join(keys_df, self.key, "left_semi")

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self._values), F.struct(*self.order_by))
        return (
            df.groupBy(*self.key)
            .agg(latest_row.alias("row"))
            .select(*self.key, "row.*")
        )

    def _commit(
        self,
        version: int,
        layers: list[_Layer],
        changes_df: DataFrame,
        also: ExtraTableWriter | None,
    ) -> None:
        with self.versions.commit(version) as staging_path:
            applied_df = store(changes_df, f"{staging_path}/changes")
            row_counts = [*(layer.rows for layer in layers), applied_df.count()]
            compactable_indices = (
                i
                for i in range(len(layers))
                if row_counts[i] <= sum(row_counts[i + 1 :])
            )
            compact_from = next(compactable_indices, len(layers))
            num_rows = sum(row_counts[compact_from:])
            num_partitions = (
                2 ** (max(0, num_rows - 1) // self.rows_per_partition).bit_length()
            )
            layer = _Layer(version, "changes", num_rows, num_partitions)
            if num_rows > row_counts[-1] or num_partitions > 1:
                combined_df = self._scan(layers[compact_from:]).unionByName(
                    applied_df.select(*self._schema.names)
                )
                compacted_df = self._newest(combined_df).select(
                    "*", self._partition(num_partitions)
                )
                compacted_df.repartition("part").write.partitionBy("part").parquet(
                    f"{staging_path}/layer"
                )
                layer = layer._replace(name="layer")
            manifest = json.dumps([*layers[:compact_from], layer]).encode()
            files.write_bytes(
                self.spark, f"{staging_path}/{_LAYER_MANIFEST_FILE}", manifest
            )
            if also:
                also(staging_path, applied_df)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("is_deleted")).drop("is_deleted")
