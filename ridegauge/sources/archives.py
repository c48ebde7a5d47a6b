"""Discover zipped timetable feeds in a folder and parse their CSV members on the executors.

Archives are parsed into *blocks*: rows that each hold a batch of consecutive records from one member. A
single pass yields the records, the headers of empty members and the read status of each archive, and the
blocks of a very large archive can be repartitioned before they are exploded.
"""

import csv
import io
import lzma
import marshal
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    lit,
    regexp_extract,
    substring_index,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridegauge.functions.text import percent_decode, null_if_missing_sql
from ridegauge.session import create_literal_df
from ridegauge.storage.archive_store import get_manifest_table
from ridegauge.storage.folder import Folder
from ridegauge.storage.scratch import materialize

MEMBER_SUFFIX = ".txt"
BLOCK_SCHEMA = (
    "member_name string, table_name string, column_names array<string>, "
    "records_before bigint, records array<array<string>>, error string"
)
BLOCK_RECORDS = 5_000
MAX_CSV_FIELD_SIZE = 2**31 - 1

# An archive emits records only if it is fully readable, so its blocks are buffered until parsing completes.
# Above this uncompressed size the buffer is compressed, keeping memory to a small multiple of the archive size.
HELD_BYTES = 8 << 20

# Exceptions raised by the zip, decompression, UTF-8 and CSV readers on corrupt or unsupported input.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    csv.Error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_archive_folder(
    spark: SparkSession, folder: str, pattern: str = "*.zip"
) -> DataFrame:
    """Recursively read the archives in a folder as ``run_id``, ``file_name`` and ``content``.

    ``run_id`` is parsed from the parent ``run_id=<id>`` folder and is empty if there is none. If the folder
    has a manifest, only the files listed in it are read.
    """
    archives = _read_binary_files(spark, folder, pattern)
    manifest = get_manifest_table(spark, folder)
    return (
        archives.join(manifest.read(), ["run_id", "file_name"], "left_semi")
        if manifest.exists()
        else archives
    )


def _read_binary_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    if not Folder(spark, folder).exists():
        raise FileNotFoundError(f"the archive folder {folder} does not exist")
    files = spark.read.load(
        str(folder), "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    input_files = files.inputFiles()
    if not input_files:
        raise FileNotFoundError(f"nothing in {folder} matches {pattern}")

    def parse_path(path: Column) -> list[Column]:
        run_id = regexp_extract(path, "/run_id=([^/]*)/[^/]+$", 1)
        file_name = substring_index(path, "/", -1)
        return [
            percent_decode(run_id).alias("run_id"),
            percent_decode(file_name).alias("file_name"),
        ]

    archives = files.select(*parse_path(col("path")), "content")
    if files.count() == len(input_files):
        return archives
    # Spark lists zero-byte files but returns no rows for them. They are failed downloads and must be reported.
    uris = create_literal_df(spark, [(uri,) for uri in input_files], "uri string")
    empty_files = uris.select(parse_path(percent_decode(col("uri")))).join(
        archives, ["run_id", "file_name"], "left_anti"
    )
    return archives.union(empty_files.withColumn("content", lit(b"")))


def get_latest_archives(archives: DataFrame) -> DataFrame:
    """Return each feed's archive from its latest run, readable or not. The selection does not read ``content``."""
    # Materializing gives the optimizer an accurate size, so ``content`` is not shuffled when this side is small.
    latest_runs = materialize(
        archives.groupBy("file_name").agg(F.max("run_id").alias("run_id")),
        "latest-runs",
    )
    return archives.join(latest_runs, ["file_name", "run_id"], "left_semi")


def read_blocks(
    archives: DataFrame, tables: Collection[str] | None = None
) -> DataFrame:
    """Parse each archive's ``content`` into blocks, passing the other columns through.

    Every archive yields one status row with a null ``member_name``, whose ``error`` is set if the archive
    is unreadable. Each CSV member of a readable archive yields at least one block. Members not listed in
    ``tables`` are still validated, but yield only their header.
    """
    schema = StructType(
        archives.drop("content").schema.fields + StructType.fromDDL(BLOCK_SCHEMA).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in batches:
            for archive, content in zip(
                batch.drop_columns("content").to_pylist(), batch.column("content")
            ):
                for block in _parse_archive_blocks(content.as_py(), tables):
                    buffer.append(archive | block)
                    buffer_size += 1 + len(block.get("records", ()))
                    if buffer_size >= BLOCK_RECORDS:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffer_size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return archives.mapInArrow(parse_batches, schema)


def outcomes(blocks: DataFrame) -> DataFrame:
    """Return one status row per archive, with ``error`` set if it is unreadable."""
    member_columns = (
        "member_name",
        "table_name",
        "column_names",
        "records_before",
        "records",
    )
    return blocks.filter("member_name IS NULL").drop(*member_columns)


def get_readable_archives(blocks: DataFrame) -> DataFrame:
    return outcomes(blocks).filter("error IS NULL").drop("error")


def get_unreadable_archives(blocks: DataFrame) -> DataFrame:
    return outcomes(blocks).filter("error IS NOT NULL")


def extract_header_columns(blocks: DataFrame) -> DataFrame:
    """Explode each member's header into one row per ``column_name``."""
    return blocks.filter("records_before = 0").withColumn(
        "column_name", explode("column_names")
    )


def records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per record, with ``record_no`` and null-padded ``cells`` in header order."""
    return blocks.selectExpr("*", "posexplode(records) AS (index, record)").selectExpr(
        "* EXCEPT (records, records_before, error, index, record)",
        "records_before + index + 1 AS record_no",
        f"transform(column_names, (name, place) -> {null_if_missing_sql('get(record, place)')}) AS cells",
    )


def extract_table_rows(
    blocks: DataFrame, table: str, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one table's records: the archive columns in ``keep``, followed by ``columns`` (null if missing)."""
    positions = transform(
        lit(list(columns)),
        lambda name: array_position("column_names", name).cast("int") - 1,
    )
    return (
        blocks.filter(col("table_name") == table)
        .select(*keep, "records", positions.alias("places"))
        .selectExpr(*keep, "places", "explode(records) AS record")
        .selectExpr(
            *keep,
            *(
                null_if_missing_sql(f"get(record, places[{index}])")
                for index in range(len(columns))
            ),
        )
        .toDF(*keep, *columns)
    )


def _parse_archive_blocks(
    content: bytes, tables: Collection[str] | None
) -> Iterable[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        if sum(member.file_size for member in archive.infolist()) <= HELD_BYTES:
            return list(_blocks(archive, tables))
        compressed_blocks = [
            zlib.compress(marshal.dumps(block), 1) for block in _blocks(archive, tables)
        ]
    except READ_ERRORS as error:
        return [{"error": f"{type(error).__name__}: {error}"}]
    return (marshal.loads(zlib.decompress(block)) for block in compressed_blocks)


def _blocks(archive: zipfile.ZipFile, tables: Collection[str] | None) -> Iterator[dict]:
    yield {"error": None}
    for name in dict.fromkeys(archive.namelist()):
        if not name.endswith(MEMBER_SUFFIX):
            # Read the member to EOF to verify its checksum.
            with archive.open(name) as stream:
                while stream.read(1 << 20):
                    pass
            continue
        table = name.rpartition("/")[2].removesuffix(MEMBER_SUFFIX).lower()
        with io.TextIOWrapper(archive.open(name), "utf-8-sig", newline="") as text:
            rows = _parse_csv_records(text)
            header = [column.lower() for column in next(rows, ())]
            member_metadata = {
                "member_name": name,
                "table_name": table,
                "column_names": header,
            }
            emitted_count = 0
            for block in batched(rows, BLOCK_RECORDS):
                if max(map(len, block)) > len(header):
                    raise csv.Error(
                        f"{name} has a record that is longer than its header"
                    )
                if tables is None or table in tables:
                    yield member_metadata | {
                        "records_before": emitted_count,
                        "records": block,
                    }
                    emitted_count += len(block)
            if not emitted_count:
                yield member_metadata | {"records_before": 0, "records": ()}


def _parse_csv_records(text: Iterable[str]) -> Iterator[list[str]]:
    """Yield CSV records, skipping blank lines. Raise ``csv.Error`` on an unterminated quote."""
    reached_eof = False

    def iter_lines() -> Iterator[str]:
        nonlocal reached_eof
        yield from text
        reached_eof = True

    csv.field_size_limit(MAX_CSV_FIELD_SIZE)
    for record in csv.reader(iter_lines()):
        if reached_eof:
            raise csv.Error("a member ends inside a quoted cell")
        if record:
            yield record
