"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are complete, so a concurrent reader or
a failed job can end up with a partial table. Here every change is written to a new folder and then
committed by creating a small version file that lists the table's data folders::

    <table>/data/write=<id>/[<partition column>=<value>/]*.parquet
    <table>/versions/<number>.json

Committed files are never modified or deleted; :meth:`Table.obsolete_folders` lists the folders that a
storage lifecycle policy may reclaim.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lit, row_number
from pyspark.sql.types import LongType, StructType

from ridegauge.session import create_literal_df
from ridegauge.storage.folder import Folder
from ridegauge.storage.scratch import materialized

logger = logging.getLogger(__name__)

type Partition = int | None
type Marks = Mapping[str, int]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
APPENDED = "write=append-"
REWRITTEN = "write=rewrite-"
MAX_COMMIT_ATTEMPTS = 5


@dataclass(frozen=True)
class Layout:
    """Partitioning and clustering settings for a table's files.

    ``partition_by`` names an integer partition column, with one folder per value. If ``derived_as`` is set,
    the column is computed from that SQL expression and hidden from readers. ``cluster_by`` sorts the
    files by those columns to enable data skipping. Set ``log`` for tables whose rows arrive roughly
    in partition order, so that each task writes its rows without a shuffle.
    """

    partition_by: str | None = None
    derived_as: str | None = None
    cluster_by: tuple[str, ...] = ()
    log: bool = False

    def partition_value(self) -> Column:
        return expr(self.derived_as or self.partition_by)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort ``df`` for writing. Oversized partitions or clusters are split across files."""
        if self.derived_as:
            df = df.withColumn(self.partition_by, self.partition_value())
        if self.log:
            return df
        if self.partition_by:
            return df.hint("rebalance", self.partition_by).sortWithinPartitions(
                self.partition_by, *self.cluster_by
            )
        if self.cluster_by:
            return df.repartitionByRange(*self.cluster_by).sortWithinPartitions(
                *self.cluster_by
            )
        return df


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict | None = None
    folders: dict[str, Partition] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def folders_in(self, partitions: Collection[Partition]) -> set[str]:
        return {
            name for name, partition in self.folders.items() if partition in partitions
        }

    def has_rewritten(
        self, partitions: Collection[Partition], since: "_Version"
    ) -> bool:
        previous = since.folders_in(partitions)
        current = self.folders_in(partitions)
        return bool(previous - current) or any(
            name.startswith(REWRITTEN) for name in current - previous
        )

    def has_reached(self, marks: Marks) -> bool:
        return any(
            name in self.marks and self.marks[name] >= mark
            for name, mark in marks.items()
        )


class Table:
    """A versioned Parquet table with optimistic concurrency control.

    ``marks`` are named high-water marks, such as the ID of the last micro-batch that a stream applied.
    They are committed atomically with the data, and a commit is skipped if any of its marks has already
    been reached, which makes replays idempotent. A commit raises ``FileExistsError`` if a concurrent
    writer has rewritten any partition that it replaces; concurrently appended rows are preserved.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout
        self._versions = Folder(spark, f"{self.path}/versions")

    def exists(self) -> bool:
        return self._current().schema is not None

    def marks(self) -> Marks:
        return self._current().marks

    def partitions(self) -> set[Partition]:
        return set(self._current().folders.values())

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the partitions that ``df`` would be written to."""
        return {
            value
            for (value,) in df.select(self.layout.partition_value())
            .distinct()
            .collect()
        }

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally limited to ``partitions``. Later commits do not affect it."""
        return self._read(self._current(), partitions)

    def create_if_absent(self, schema: str | StructType) -> "Table":
        base = self._current()
        if base.schema is None:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._publish(_Version(base.number + 1, schema.jsonValue()))
        return self

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema with ``df`` and return the committed snapshot."""
        base, added = self._current(), self._write(df)
        return self._read(
            self._commit(base, df.schema, added, set(base.folders.values()))
        )

    def append(self, df: DataFrame, marks: Marks | None = None) -> set[Partition]:
        """Append ``df`` and return the affected partitions."""
        base = self._current()
        added = self._write(df, APPENDED)
        self._commit(base, df.schema, added, (), marks)
        return set(added.values())

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        base, added = self._current(), self._write(df)
        self._commit(base, df.schema, added, set(added.values()))

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection[Partition] | None = None,
        marks: Marks | None = None,
    ) -> None:
        """Overwrite the table, or only ``partitions``, with the result of applying ``transform`` to its rows."""
        base = self._current()
        df = transform(self._read(base, partitions))
        replaced_partitions = set(
            base.folders.values() if partitions is None else partitions
        )
        self._commit(base, df.schema, self._write(df), replaced_partitions, marks)

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Upsert ``df``, replacing existing rows that match on ``key`` and inserting the rest.

        The key must be unique on both sides and determine the partition. Only the partitions present in
        ``df`` are rewritten; passing them as ``partitions`` avoids an extra scan of ``df``.
        """
        existing_partitions = self.create_if_absent(df.schema).partitions()
        if partitions is None:
            partitions = (
                self.partitions_of(df)
                if existing_partitions and self.layout.partition_by
                else existing_partitions
            )

        def merge(existing_df: DataFrame) -> DataFrame:
            if existing_partitions.isdisjoint(partitions):
                return existing_df.unionByName(df)
            combined_df = existing_df.withColumn("_age", lit(1)).unionByName(
                df.withColumn("_age", lit(0))
            )
            recency_rank = row_number().over(Window.partitionBy(*key).orderBy("_age"))
            return (
                combined_df.withColumn("_age", recency_rank)
                .filter("_age = 1")
                .drop("_age")
            )

        self.rewrite(merge, partitions)

    def merge_files(self) -> None:
        """Compact the partitions that appends have fragmented across multiple folders."""
        folder_counts = Counter(self._current().folders.values())
        if fragmented_partitions := {
            partition for partition, count in folder_counts.items() if count > 1
        }:
            compaction_table = Table(
                self.spark, self.path, replace(self.layout, log=False)
            )
            compaction_table.rewrite(
                lambda df: df.hint("rebalance"), fragmented_partitions
            )

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        base = self._current()
        if base.folders_in(partitions):
            self._commit(base, StructType.fromJson(base.schema), {}, partitions)

    def drop(self) -> None:
        """Drop the table by committing an empty version. Data files are not deleted."""
        self._publish(_Version(self._current().number + 1))

    def obsolete_folders(self) -> list[str]:
        """List the data folders not referenced by the current version. Call only while no job is writing."""
        active_folders = self._current().folders
        write_folders = Folder(self.spark, f"{self.path}/data").subfolders()
        all_folders = [
            name
            for write_folder in write_folders
            for name in self._folders_of(write_folder) or [write_folder]
        ]
        return [
            f"{self.path}/data/{name}"
            for name in all_folders
            if name not in active_folders
        ]

    def _read(
        self, version: _Version, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table is published at {self.path}")
        schema = StructType.fromJson(version.schema)
        folders = (
            version.folders if partitions is None else version.folders_in(partitions)
        )
        paths = [f"{self.path}/data/{name}" for name in sorted(folders)]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        if not self.layout.partition_by:
            return self.spark.read.schema(schema).parquet(*paths)
        output_columns = schema.fieldNames()
        if self.layout.derived_as:
            schema.add(self.layout.partition_by, LongType())
        return (
            self.spark.read.schema(schema)
            .option("basePath", f"{self.path}/data")
            .parquet(*paths)
            .select(output_columns)
        )

    def _write(self, df: DataFrame, prefix: str = REWRITTEN) -> dict[str, Partition]:
        write_folder = prefix + uuid.uuid4().hex
        # Range partitioning samples the input to find its boundaries, so materialize it to avoid computing it twice.
        is_range_partitioned = self.layout.cluster_by and not self.layout.partition_by
        with (
            materialized(df, "unclustered") if is_range_partitioned else nullcontext(df)
        ) as source_df:
            self.layout.arrange(source_df).write.parquet(
                f"{self.path}/data/{write_folder}", partitionBy=self.layout.partition_by
            )
        return self._folders_of(write_folder)

    def _commit(
        self,
        base: _Version,
        schema: StructType,
        added: dict[str, Partition],
        replaced_partitions: Collection[Partition],
        marks: Marks | None = None,
    ) -> _Version:
        marks = dict(marks or {})
        removed = base.folders_in(replaced_partitions)
        rewritten_partitions = {
            *replaced_partitions,
            *(
                partition
                for name, partition in added.items()
                if name.startswith(REWRITTEN)
            ),
        }
        for attempts_left in reversed(range(MAX_COMMIT_ATTEMPTS)):
            latest = self._current()
            if latest.has_reached(marks):
                return latest
            if latest.has_rewritten(rewritten_partitions, since=base):
                raise FileExistsError(
                    f"another writer has rewritten the same partitions of {self.path}"
                )
            retained = {
                name: partition
                for name, partition in latest.folders.items()
                if name not in removed
            }
            if (
                retained
                and StructType.fromJson(latest.schema).simpleString()
                != schema.simpleString()
            ):
                raise ValueError(
                    f"{schema.simpleString()} does not match the rows stored at {self.path}"
                )
            next_version = _Version(
                latest.number + 1,
                schema.jsonValue(),
                retained | added,
                latest.marks | marks,
            )
            try:
                return self._publish(next_version)
            except FileExistsError:
                # A concurrent writer committed this version number. Retry, as it may have changed other partitions.
                if not attempts_left:
                    raise

    def _folders_of(self, write_folder: str) -> dict[str, Partition]:
        if not self.layout.partition_by:
            return {write_folder: None}
        subfolders = Folder(self.spark, f"{self.path}/data/{write_folder}").subfolders()
        partition_values = {
            name: name.partition("=")[2] for name in subfolders if "=" in name
        }
        return {
            f"{write_folder}/{name}": None if value == NULL_PARTITION else int(value)
            for name, value in partition_values.items()
        }

    def _publish(self, version: _Version) -> _Version:
        self._versions.create_text(
            f"{version.number}.json", json.dumps(asdict(version))
        )
        logger.info("published version %d of %s", version.number, self.path)
        return version

    def _current(self) -> _Version:
        # Version numbers are contiguous, so exponential search finds the latest without listing a stream's many versions.
        latest, step = 0, 1
        while step:
            if self._versions.has(f"{latest + step}.json"):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return (
            _Version(**json.loads(self._versions.read_text(f"{latest}.json")))
            if latest
            else _Version()
        )
