"""A versioned Parquet table that jobs update incrementally."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from ledgerfold.operators.joins import colocate, lookup, portioned
from ledgerfold.sources.paths import list_names_descending, publish_text, read_text

NUM_BUCKETS = 32

_WHOLE, _CHANGES = "whole", "changes"

# Maps each partition to its active data folders, oldest first.
_Folders = dict[str, list[str]]


@dataclass(frozen=True)
class StoredTable:
    """A single-writer, merge-on-read table whose schema is the DDL string ``columns``.

    Each version writes only its changed rows to new folders and becomes visible once a commit
    file lists them. Commits are atomic: readers never see a partial version, a failed write leaves
    the table unchanged, and no file is overwritten. Writing an existing version is a no-op, so
    batch replays are idempotent. With a ``key``, reads return the latest version of each row.

    The table can be ``partitioned_by`` one key column: by month for dates, otherwise by hash
    bucket. A batch then reads only the partitions it affects, and each partition is compacted
    independently after ``compact_after`` changes.
    """

    spark: SparkSession
    folder: str
    columns: str
    key: Sequence[str] = ()
    partitioned_by: str | None = None
    compact_after: int = 16

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> StoredTable:
        """Open an existing table for reading, even while its writer is running."""
        commit = cls(spark, folder, "")._latest_commit()
        if commit["version"] is None:
            raise FileNotFoundError(f"no stored table in {folder}")
        return cls(
            spark, folder, commit["columns"], commit["key"], commit["partitioned_by"]
        )

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there are no commits."""
        return self._latest_commit()["version"]

    def next_version(self) -> int:
        """Return the next version number, for writers that do not track their own."""
        latest_version = self.version()
        return 0 if latest_version is None else latest_version + 1

    def has(self, version: int) -> bool:
        """Return whether the table is at ``version`` or later."""
        latest_version = self.version()
        return latest_version is not None and version <= latest_version

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the key values in ``among``."""
        return self._current_rows(self._touched(among), among)

    def stored_rows(self, among: DataFrame | None = None) -> int:
        """Count the rows that :meth:`read` scans, including superseded versions."""
        return self._scan(self._touched(among), None).count()

    def write(self, version: int, df: DataFrame, deleted: Column | None = None) -> None:
        """Upsert ``df`` (append if there is no key), deleting rows where ``deleted`` is true."""
        if self.has(version):
            return
        folders = self._latest_commit()["folders"]
        for part, new_folders in self._write_folders(
            version, _CHANGES, df, deleted
        ).items():
            folders[part] = folders.get(part, []) + new_folders
        self._commit(version, self._compacted(version, folders))

    def replace(self, version: int, df: DataFrame) -> None:
        """Replace the entire table contents with ``df``."""
        if not self.has(version):
            self._commit(version, self._write_folders(version, _WHOLE, df))

    def _touched(self, among: DataFrame | None) -> list[list[str]]:
        """Return each partition's folders, pruning partitions that cannot match ``among``."""
        folders = self._latest_commit()["folders"]
        if folders and among is not None and self.partitioned_by in among.columns:
            part_ids = {
                str(row[0])
                for row in among.select(self._partition()).distinct().collect()
            }
            folders = {
                part: names for part, names in folders.items() if part in part_ids
            }
        return list(folders.values())

    def _compacted(self, version: int, folders: _Folders) -> _Folders:
        """Compact partitions with too many folders and return the updated folder mapping.

        Tables without a key are append-only, so their rows are compacted only once.
        """
        candidates = {
            part: [name for name in names if self.key or f".{_CHANGES}." in name]
            for part, names in folders.items()
        }
        to_compact = {
            part: names
            for part, names in candidates.items()
            if len(names) > self.compact_after
        }
        if not to_compact:
            return folders
        df = self._current_rows(to_compact.values())
        compacted = self._write_folders(
            version, _WHOLE, df if self.key else colocate(df)
        )
        return folders | {
            part: [name for name in folders[part] if name not in names]
            + compacted.get(part, [])
            for part, names in to_compact.items()
        }

    def _current_rows(
        self, partitions: Collection[list[str]], among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest version of each row, excluding tombstones.

        Only partitions with multiple folders are shuffled.
        """
        to_merge = [names for names in partitions if self.key and len(names) > 1]
        df = self._scan([names for names in partitions if names not in to_merge], among)
        if to_merge:
            latest_values = (
                F.max_by(c, "_version").alias(c)
                for c in df.columns
                if c not in self.key
            )
            row_count = self._scan(to_merge, None).count()
            row_versions = portioned(self._scan(to_merge, among), row_count, *self.key)
            df = df.unionByName(row_versions.groupBy(*self.key).agg(*latest_values))
        return df.filter(~F.col("_deleted")).select(*self._schema.names)

    def _scan(self, partitions: list[list[str]], among: DataFrame | None) -> DataFrame:
        schema = StructType.fromDDL(
            f"{self.columns}, _version bigint, _deleted boolean"
        )
        paths = [
            f"{self.folder}/data/{name}" for name in chain.from_iterable(partitions)
        ]
        if not paths:
            null_cols = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        df = self.spark.read.schema(schema).parquet(*paths)
        return (
            df
            if among is None
            else lookup(df, among.distinct(), among.columns, "left_semi")
        )

    def _partition(self) -> Column:
        data_type = self._schema[self.partitioned_by].dataType
        value = F.col(self.partitioned_by).cast(data_type)
        if data_type == DateType():
            return F.coalesce(F.year(value) * 100 + F.month(value), F.lit(0))
        return F.pmod(F.xxhash64(value), F.lit(NUM_BUCKETS))

    def _write_folders(
        self,
        version: int,
        write_type: str,
        df: DataFrame,
        deleted: Column | None = None,
    ) -> _Folders:
        name = f"rows.{version}.{write_type}.{uuid.uuid4().hex}"
        path = f"{self.folder}/data/{name}"
        df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema),
            F.lit(version).cast("long").alias("_version"),
            (F.lit(False) if deleted is None else deleted).alias("_deleted"),
        )
        if not self.partitioned_by:
            df.write.parquet(path)
            return {"": [name]}
        partitioned_df = colocate(df.withColumn("_part", self._partition()), "_part")
        partitioned_df.write.partitionBy("_part").parquet(path)
        entries = (
            child.partition("=") for child in list_names_descending(self.spark, path)
        )
        return {part: [f"{name}/_part={part}"] for _, _, part in entries if part}

    def _commit(self, version: int, folders: _Folders) -> None:
        commit = {
            "number": self._latest_commit()["number"] + 1,
            "version": version,
            "columns": self.columns,
            "key": list(self.key),
            "partitioned_by": self.partitioned_by,
            "folders": folders,
        }
        path = f"{self.folder}/commits/{commit['number']:012d}.{version}.json"
        publish_text(self.spark, path, json.dumps(commit))

    def _latest_commit(self) -> dict[str, Any]:
        latest_file = next(
            list_names_descending(self.spark, f"{self.folder}/commits"), "."
        )
        if latest_file.startswith("."):
            return {"number": -1, "version": None, "folders": {}}
        if not latest_file.endswith(".json"):
            raise ValueError(
                f"{self.folder} has an older layout; build the table in a new folder"
            )
        return json.loads(read_text(self.spark, f"{self.folder}/commits/{latest_file}"))

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromDDL(self.columns)
