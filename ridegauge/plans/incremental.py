"""Incremental loading of a raw timetable table, processing only the feeds that changed in each run."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, sha2

from ridegauge.operators.joins import lookup_join
from ridegauge.operators.staging import RAW_COLUMNS
from ridegauge.schemas import build_string_schema
from ridegauge.sources import archives
from ridegauge.storage.scratch import materialized
from ridegauge.storage.warehouse import Warehouse


class IncrementalTable:
    """A data table plus a ledger that records the currently loaded archive for each feed.

    A merge appends the rows of the changed feeds, then atomically updates the ledger to reference them.
    Readers see only rows that the ledger references, so a feed is never partially replaced, and the files
    of unchanged feeds are not rewritten.
    """

    def __init__(self, warehouse: Warehouse, table: str = "trips"):
        self.table = table
        self.columns = list(RAW_COLUMNS[table])
        self.rows = warehouse.table(f"incremental/{table}")
        self.rows.create_if_absent(
            build_string_schema("file_name", "load_id", *self.columns)
        )
        self.ledger = warehouse.table(f"incremental/{table}_ledger")
        self.ledger.create_if_absent(
            build_string_schema(
                "file_name", "load_id", "loaded_run_id", "loaded_sha256"
            )
        )

    def read(self) -> DataFrame:
        return self._current_rows().select("file_name", "loaded_run_id", *self.columns)

    def merge_runs(self, downloads: DataFrame) -> None:
        """Merge the runs in ``downloads`` sequentially, oldest first."""
        for (run_id,) in sorted(downloads.select("run_id").distinct().collect()):
            self.merge(downloads.filter(col("run_id") == run_id))

    def merge(self, downloads: DataFrame) -> None:
        """Apply archives in run order, skipping those that are unreadable, unchanged or outdated."""
        # Archives whose checksum matches the loaded one are not extracted again and keep their existing rows.
        is_loaded = "sha256 <=> loaded_sha256"
        pending = (
            downloads.withColumn("sha256", sha2("content", 256))
            .join(self.ledger.read(), "file_name", "left")
            .filter("load_id IS NULL OR run_id >= loaded_run_id")
            .withColumn(
                "load_id",
                expr(f"if({is_loaded}, load_id, '{uuid.uuid4().hex}' || run_id)"),
            )
            .withColumn("content", expr(f"if({is_loaded}, X'', content)"))
            .select(
                "file_name", "run_id", "load_id", "sha256", "loaded_sha256", "content"
            )
        )
        with materialized(
            archives.read_blocks(pending, [self.table]), "archive-blocks"
        ) as blocks:
            ledger_updates = _get_latest_changes(
                archives.outcomes(blocks).filter(f"error IS NULL OR {is_loaded}")
            )
            changed_blocks = blocks.join(
                ledger_updates, ["file_name", "load_id"], "left_semi"
            )
            self.rows.append(
                archives.extract_table_rows(
                    changed_blocks,
                    self.table,
                    self.columns,
                    keep=["file_name", "load_id"],
                )
            )
            self.ledger.upsert(ledger_updates, ["file_name"])

    def compact(self) -> None:
        """Rewrite the table, dropping rows superseded by later runs."""
        self.rows.replace(
            self._current_rows().select("file_name", "load_id", *self.columns)
        )

    def _current_rows(self) -> DataFrame:
        # Read the ledger first: rows are always committed before the ledger entries that reference them.
        ledger = self.ledger.read()
        return lookup_join(
            self.rows.read(), ledger, ["file_name", "load_id"], self.columns
        )


def _get_latest_changes(valid_archives: DataFrame) -> DataFrame:
    """Return a ledger row for each feed's latest archive whose checksum differs from the previous one."""
    previous_sha256 = "lag(sha256) OVER (PARTITION BY file_name ORDER BY run_id)"
    return (
        valid_archives.selectExpr(
            "*", f"NOT sha256 <=> coalesce({previous_sha256}, loaded_sha256) AS changed"
        )
        .filter("changed")
        .groupBy("file_name")
        .agg(
            expr(
                "max(struct(run_id AS loaded_run_id, sha256 AS loaded_sha256, load_id)) AS last_change"
            )
        )
        .select("file_name", "last_change.*")
    )
