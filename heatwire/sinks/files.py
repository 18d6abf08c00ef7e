"""File sinks in shared storage. They never overwrite or delete the output of an earlier run."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, nvl2, regexp_extract, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from heatwire.functions.text import RFC_4180_OPTIONS
from heatwire.storage import NumberedFolder


@dataclass(frozen=True)
class FileFormat:
    """A file format with the read and write options needed to round-trip data."""

    name: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)

    def write(self, rows: DataFrame, path: str) -> None:
        """Write the rows to a new folder, failing if it already exists."""
        rows.write.save(path, self.name, **self.write_options)

    def appender(self, stream_df: DataFrame, path: str) -> DataStreamWriter:
        """Return a writer for Spark's built-in file sink, which appends each micro-batch exactly once."""
        return stream_df.writeStream.format(self.name).options(
            path=path, **self.write_options
        )

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> DataFrame:
        return spark.read.load(path, self.name, schema, **self.read_options)


PARQUET = FileFormat("parquet")
TEXT = FileFormat("text")
# Headerless CSV for rows without nulls. Quoting preserves a leading byte order mark. Spark reads empty
# strings as null unless nullValue is overridden, so use a Unicode non-character plus a newline as a sentinel.
CSV = FileFormat(
    "csv",
    write_options={**RFC_4180_OPTIONS, "lineSep": "\n", "quoteAll": True},
    read_options={
        **RFC_4180_OPTIONS,
        "lineSep": "\n",
        "multiLine": True,
        "nullValue": f"{chr(0xFFFF)}\n",
    },
)


class BatchLog:
    """An append-only sink with one subfolder per micro-batch. Appending the same batch again is a no-op."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = NumberedFolder(spark, path, "batch")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self._folder.publish(
            batch_id, lambda temp_dir: PARQUET.write(rows, self._folder / temp_dir)
        )

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self.read_by_batch().drop("batch")

    def read_by_batch(self) -> DataFrame:
        """Read all rows appended so far, with the micro-batch id in the ``batch`` column."""
        return PARQUET.read(self._spark, self._folder.path)

    def read_current(self, *keys: str) -> DataFrame:
        """Read the latest row for each key from a log of updates."""
        updates_df = self.read_by_batch()
        value_cols = [
            name for name in updates_df.columns if name not in (*keys, "batch")
        ]
        return updates_df.groupBy(*keys).agg(
            *[max_by(name, "batch").alias(name) for name in value_cols]
        )


class StagingLog(BatchLog):
    """A staging log between two streaming queries that retains only the entries the reader may still need.

    An entry visible during the reader's micro-batch N is consumed by N + 1 at the latest, which is
    committed before N + 2 starts. A restart revisits the last committed micro-batch, so entries are
    retained for three micro-batches. Entries from earlier runs are never deleted.
    """

    _READS_KEPT = 3

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._listings: deque[list[int]] = deque()

    def note_read(self) -> None:
        """Record a read and delete expired entries. Call once in each reader micro-batch to avoid racing its listing."""
        if len(self._listings) == self._READS_KEPT:
            self._folder.discard(self._listings.popleft())
        self._listings.append(self._folder.numbers())


class SnapshotTable:
    """A table stored as full snapshots, one subfolder per version. The highest version is current.

    Each version is derived only from earlier versions, so replaying a micro-batch is idempotent.
    """

    INITIAL_VERSION = -1

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        schema: str | None = None,
    ):
        self._spark = spark
        self._folder = NumberedFolder(spark, path, "version", retain=3)
        self._format = file_format
        self._schema: StructType | str | None = schema

    def load(self, rows: DataFrame) -> None:
        """Write the table's initial snapshot."""
        self.replace(rows, self.INITIAL_VERSION)

    def replace(self, rows: DataFrame, version: int) -> None:
        self._folder.publish(
            version, lambda temp_dir: self._format.write(rows, self._folder / temp_dir)
        )
        self._schema = rows.schema

    def upsert(
        self, changes_df: DataFrame, version: int, keys: Sequence[str] = ("id",)
    ) -> None:
        """Update all rows with a matching key and insert new keys. Expects at most one change per key."""
        existing_df = self.read(below=version)
        self.replace(
            (
                changes_df
                if existing_df is None
                else _apply_upserts(existing_df, changes_df, list(keys))
            ),
            version,
        )

    def read(self, below: int | None = None) -> DataFrame | None:
        """Read the latest version, or the latest before ``below`` if given. Return ``None`` if there is none."""
        version_dir = self._folder.newest(below)
        return (
            self._format.read(self._spark, self._folder / version_dir, self._schema)
            if version_dir
            else None
        )


class UpsertLog:
    """A merge-on-read table in which each version stores only the changed keys. A key may have multiple rows.

    Once ``max_versions`` versions are active, the next write also compacts the most recent ones of
    similar size. This size-tiered compaction avoids rewriting many cold keys for a few hot ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = ("id",),
        max_versions: int = 16,
    ):
        self._spark = spark
        self._folder = NumberedFolder(spark, path, "version")
        self._keys = list(keys)
        self._max_versions = max_versions
        self._schema: StructType | None = None

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Replace all rows for the keys in ``changes_df``."""
        active_versions = self._live(below=version)
        self._folder.keep_only([*active_versions, version])
        versions_to_compact = (
            self._similar_in_size(list(active_versions))
            if len(active_versions) >= self._max_versions
            else []
        )
        if versions_to_compact:
            changes_df = changes_df.unionByName(
                self._newest(versions_to_compact, changes_df, "left_anti")
            )

        def write_version(temp_dir: str) -> None:
            PARQUET.write(changes_df, self._folder / temp_dir)
            if versions_to_compact:
                self._folder.write_text(
                    f"{temp_dir}/_covers_{version}_{active_versions[versions_to_compact[-1]]}",
                    "",
                )

        self._folder.publish(version, write_version)
        self._schema = changes_df.schema

    def read(
        self, below: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the latest rows per key, optionally limited to versions before ``below`` and keys in ``keys_of``."""
        active_versions = list(self._live(below))
        return (
            self._newest(active_versions, keys_of, "left_semi")
            if active_versions
            else None
        )

    def _live(self, below: int | None) -> dict[int, int]:
        """Map each version not superseded by compaction to the oldest version it covers, newest first."""
        compacted_ranges = dict(
            map(int, name.split("_")[2:])
            for name in self._folder.names("version=*/_covers_*")
        )
        active_versions: dict[int, int] = {}
        for version in self._folder.numbers(below):
            if not active_versions or version < min(active_versions.values()):
                active_versions[version] = compacted_ranges.get(version, version)
        return active_versions

    def _similar_in_size(self, versions: list[int]) -> list[int]:
        sizes = [
            self._folder.size(self._folder.name_of(version)) for version in versions
        ]
        num_selected = 1
        while num_selected < len(sizes) and sizes[num_selected] <= 2 * sum(
            sizes[:num_selected]
        ):
            num_selected += 1
        return versions[:num_selected]

    def _newest(
        self, versions: list[int], filter_df: DataFrame | None, join_type: str
    ) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        df = reader.parquet(
            *(self._folder / self._folder.name_of(version) for version in versions)
        )
        version_col = regexp_extract("_metadata.file_path", r"(-?\d+)/[^/]*$", 1).cast(
            "bigint"
        )
        df = df.withColumn("_version", version_col)
        if filter_df is not None:
            keys_df = filter_df.select(
                [col(key).alias(f"_{key}") for key in self._keys]
            ).distinct()
            df = df.join(
                keys_df,
                [col(key).eqNullSafe(col(f"_{key}")) for key in self._keys],
                join_type,
            )
        if len(versions) > 1:
            latest_version = F.max("_version").over(Window.partitionBy(*self._keys))
            df = df.withColumn("_newest", latest_version).where("_version = _newest")
        return df.drop("_version", "_newest")


def _apply_upserts(
    existing_df: DataFrame, changes_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Upsert with a left join and an anti join, since Spark cannot broadcast a full outer join or split it on skew."""
    value_cols = [name for name in existing_df.columns if name not in keys]
    change_col = col("_change")
    joined_df = existing_df.join(
        changes_df.select(*keys, struct(*value_cols).alias("_change")), keys, "left"
    )
    updated_df = joined_df.withColumns(
        {name: nvl2(change_col, change_col[name], name) for name in value_cols}
    )
    matched_keys_df = (
        existing_df.join(changes_df, keys, "left_semi").select(*keys).distinct()
    )
    inserted_df = changes_df.join(matched_keys_df, keys, "left_anti")
    return updated_df.select(*existing_df.columns).unionByName(
        inserted_df.select(*existing_df.columns)
    )
