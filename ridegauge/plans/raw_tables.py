"""Load downloaded archives into raw tables with string-typed columns."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
)

from ridegauge.operators.archive_changes import with_changed_flag
from ridegauge.operators.joins import lookup_join
from ridegauge.operators.staging import Timetable
from ridegauge.session import run_concurrently, create_literal_df
from ridegauge.sources import archives
from ridegauge.storage.archive_store import (
    MANIFEST_ENTRY_SCHEMA,
    get_manifest_table,
    store_archives,
)
from ridegauge.storage.scratch import materialized
from ridegauge.storage.warehouse import UNREADABLE_ARCHIVES, Warehouse

# A raw table's first column holds each row's source archive. Extra underscores are prepended on a name collision.
SOURCE_FILE_COLUMN = "_file_name"


def get_archive_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/archives"


def snapshot_archives(warehouse: Warehouse, downloads: DataFrame) -> DataFrame:
    """Store archives unchanged under their run id and return the manifest of all stored runs.

    Storing a run again replaces its manifest entries and leaves those of other runs unchanged.
    """
    new_entries = store_archives(downloads, get_archive_folder(warehouse))
    manifest = get_manifest_table(
        warehouse.spark, get_archive_folder(warehouse)
    ).create_if_absent(MANIFEST_ENTRY_SCHEMA)
    stored_run_ids = new_entries.select("run_id").distinct()
    retained_entries = lookup_join(
        manifest.read(), stored_run_ids, ["run_id"], ["file_name"], "left_anti"
    )
    return with_changed_flag(
        manifest.replace(retained_entries.unionByName(new_entries))
    )


def report_unreadable(warehouse: Warehouse, blocks: DataFrame) -> DataFrame:
    """Publish the archives that could not be read, each with its error."""
    return warehouse.table(UNREADABLE_ARCHIVES).replace(
        archives.get_unreadable_archives(blocks)
    )


def load_raw_tables(warehouse: Warehouse, downloads: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the raw zone with the archive members in ``downloads`` and return its tables by name.

    Members with the same name form one table whose schema is the union of their columns. Tables and
    columns from earlier loads that no longer appear in any archive are dropped.
    """
    # Rebalancing keeps the largest archive from skewing later stages; sorting lets each table's scan
    # skip the blocks of other tables.
    unpacked = (
        archives.read_blocks(downloads)
        .hint("rebalance")
        .sortWithinPartitions("table_name")
    )
    with materialized(unpacked, "archive-blocks") as blocks:
        headers = (
            archives.extract_header_columns(blocks)
            .select("table_name", "column_name")
            .distinct()
        )
        columns_by_table: dict[str, list[str]] = {}
        for table, column in sorted(headers.collect()):
            columns_by_table.setdefault(table, []).append(column)

        def load_table(table: str) -> DataFrame:
            df = archives.extract_table_rows(
                blocks, table, columns_by_table[table], keep=["file_name"]
            )
            source_column = SOURCE_FILE_COLUMN
            while source_column in columns_by_table[table]:
                source_column = f"_{source_column}"
            return warehouse.table(f"raw/{table}").replace(
                df.toDF(source_column, *columns_by_table[table])
            )

        load_tasks = [partial(load_table, table) for table in columns_by_table]
        *loaded_tables, _ = run_concurrently(
            warehouse.spark, *load_tasks, partial(report_unreadable, warehouse, blocks)
        )
    for stale_table in set(warehouse.tables("raw")) - columns_by_table.keys():
        warehouse.table(f"raw/{stale_table}").drop()
    return dict(zip(columns_by_table, loaded_tables))


def load_archive_folder(
    warehouse: Warehouse, folder: str, pattern: str = "*.zip"
) -> dict[str, DataFrame]:
    """Run :func:`load_raw_tables` on each feed's latest archive in a folder, which must contain at least one."""
    downloads = archives.read_archive_folder(warehouse.spark, folder, pattern)
    return load_raw_tables(warehouse, archives.get_latest_archives(downloads))


def load_raw_timetable(warehouse: Warehouse) -> Timetable:
    """Read the four timetable tables from the raw zone, using an empty DataFrame for any that is missing."""
    empty_df = create_literal_df(warehouse.spark, [], f"{SOURCE_FILE_COLUMN} string")
    tables = (warehouse.table(f"raw/{name}") for name in Timetable._fields)
    return Timetable(
        *(table.read() if table.exists() else empty_df for table in tables)
    )


def profile_columns(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row, non-null and distinct counts for every column of the given raw tables."""
    tables = {table: df.drop(df.columns[0]) for table, df in tables.items()}
    # A zero-count placeholder row per column keeps the columns of empty tables in the report.
    placeholders = [
        (table, column, None, 0)
        for table, df in tables.items()
        for column in df.columns
    ]
    unpivoted_dfs = [
        create_literal_df(
            warehouse.spark,
            placeholders,
            "table_name string, column_name string, value string, cells int",
        )
    ]
    for table, df in tables.items():
        column_values = explode(map_from_arrays(lit(df.columns), array("*"))).alias(
            "column_name", "value"
        )
        unpivoted_dfs.append(
            df.select(
                lit(table).alias("table_name"), column_values, lit(1).alias("cells")
            )
        )
    return (
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("cells").alias("row_count"),
            count("value").alias("filled_count"),
            count_distinct("value").alias("distinct_count"),
        )
    )
