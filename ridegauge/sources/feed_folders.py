"""Read unzipped timetable feeds: one ``<feed>`` or ``feed_id=<feed>`` folder per feed, with a CSV file per table."""

import csv
import io

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    element_at,
    posexplode,
    regexp_replace,
    split,
)

from ridegauge.functions.text import percent_decode, null_if_missing_sql
from ridegauge.operators.joins import lookup_join
from ridegauge.operators.staging import Timetable
from ridegauge.schemas import build_string_schema
from ridegauge.session import create_literal_df, overridden, parallelism
from ridegauge.storage.scratch import materialize

# Files above this size are checked for multiline records, and split across tasks if they have none.
LARGE_FILE_BYTES = 128 << 20
_CSV_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
COMPLETE_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"


def read_feed_table(
    spark: SparkSession, folder: str, table: str, large_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Read all ``<folder>/<feed>/<table>.txt`` files into one string-typed DataFrame with ``feed_id`` first.

    The schema is the union of all files' columns, matched by lowercased name, with nulls where a file
    lacks a column. Spark's CSV reader matches by position, so fields are read positionally in one scan,
    regardless of how many header layouts exist, and then mapped to columns using each file's own header.
    """
    path_glob = f"{folder}/*/{table}.txt"
    headers = materialize(
        _read_headers(_load_files(spark, path_glob, "binaryFile")), "headers"
    )
    max_positions = (
        headers.select(posexplode("names")).groupBy("col").agg(F.max("pos")).collect()
    )
    if not max_positions:
        raise FileNotFoundError(f"no feed has a header in {path_glob}")
    columns = sorted(name for name, _ in max_positions if name != "feed_id")
    cell_columns = [
        f"cell_{position}"
        for position in range(1 + max(position for _, position in max_positions))
    ]

    def scan_csv(file_filter: Column, multiline: bool) -> DataFrame:
        records = _load_files(
            spark,
            path_glob,
            "csv",
            build_string_schema(*cell_columns),
            header=True,
            multiLine=multiline,
            escape='"',
        )
        return records.filter(file_filter).select(
            "_metadata.file_path", array(*cell_columns).alias("cells")
        )

    is_large = col("_metadata.file_size") > large_bytes
    unsplittable_paths = _find_unsplittable_files(
        _load_files(spark, path_glob, "text").filter(is_large)
    )
    should_split = is_large & ~col("_metadata.file_path").isin(unsplittable_paths)
    raw_df = scan_csv(~should_split, multiline=True).union(
        scan_csv(should_split, multiline=False)
    )

    # Decode twice: the path is a URI, and the feed's folder name is itself percent-encoded.
    feed_folder = percent_decode(element_at(split("file_path", "/"), -2))
    file_layouts = headers.select(
        "file_path",
        percent_decode(regexp_replace(feed_folder, "^feed_id=", "")).alias("feed_id"),
        array(
            *((array_position("names", name) - 1).cast("int") for name in columns)
        ).alias("places"),
    )
    column_exprs = (
        null_if_missing_sql(f"get(cells, places[{index}])")
        for index in range(len(columns))
    )
    return (
        lookup_join(raw_df, file_layouts, ["file_path"], ["cells"])
        .selectExpr("feed_id", *column_exprs)
        .toDF("feed_id", *columns)
    )


def read_feed_timetable(spark: SparkSession, folder: str) -> Timetable:
    """Read the four raw timetable tables for all feeds. Only ``transfers`` may be missing from every feed."""
    required_tables = [
        read_feed_table(spark, folder, table)
        for table in ("stop_times", "trips", "stops")
    ]
    try:
        return Timetable(*required_tables, read_feed_table(spark, folder, "transfers"))
    except FileNotFoundError:
        return Timetable(
            *required_tables, create_literal_df(spark, [], "feed_id string")
        )


def _load_files(
    spark: SparkSession,
    path_glob: str,
    file_format: str,
    schema: str | None = None,
    **options,
) -> DataFrame:
    try:
        # Cap the listing parallelism; by default Spark launches one task per file.
        with overridden(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            str(parallelism(spark)),
        ):
            return spark.read.load(path_glob, file_format, schema, **options)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no feed file matches {path_glob}") from None


def _find_unsplittable_files(lines: DataFrame) -> list[str]:
    """Return the paths of files containing a line that is neither empty nor a complete record.

    The paths are collected because a scan can prune files with a literal filter, but not with a join.
    """
    line = col("value")
    is_complete = (line == "") | (
        line.rlike(r"[^\x00- ]")
        & (~line.contains('"') | line.rlike(COMPLETE_RECORD_PATTERN))
    )
    return [
        path
        for (path,) in lines.filter(~is_complete)
        .select("_metadata.file_path")
        .distinct()
        .collect()
    ]


def _read_headers(files: DataFrame) -> DataFrame:
    """Return the lowercased column ``names`` of each file that has a header. Only the header is read."""

    @arrow_udf("array<string>")
    def read_column_names(uris: pa.Array) -> pa.Array:
        return pa.array(map(_read_header, uris.to_pylist()), pa.list_(pa.string()))

    paths = files.select("_metadata.file_path")
    return paths.withColumn(
        "names", read_column_names(regexp_replace("file_path", "^s3[an]:", "s3:"))
    )


def _read_header(uri: str) -> list[str]:
    filesystem, path = FileSystem.from_uri(uri)
    with io.TextIOWrapper(
        filesystem.open_input_stream(path), "utf-8-sig", "replace", newline=""
    ) as text:
        return [name.lower() for name in next(filter(None, csv.reader(text)), ())]
