"""Store downloaded archives as plain files, written directly from the executors."""

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from ridegauge.storage.folder import Folder
from ridegauge.storage.scratch import materialize
from ridegauge.storage.table import Table

MANIFEST_ENTRY_SCHEMA = (
    "run_id string, file_name string, size_bytes bigint, sha256 string"
)

# Characters that are invalid in a Hadoop path component, and prefixes that make Spark treat a file as hidden.
UNSAFE_PATH_PATTERN = r"[/:\x00-\x1f]|^[._]"


def get_manifest_table(spark: SparkSession, folder: str) -> Table:
    """Return the manifest of valid files in a folder of runs. Unlisted files are orphans left by a rerun."""
    return Table(spark, f"{re.sub('/run_id=[^/]*/*$', '', str(folder))}/_manifest")


def store_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Write each ``content`` to ``<folder>/run_id=<run_id>/<file_name>`` and return its size and hash as read back.

    Each file is written under a hidden temporary name and then renamed, so readers never see a partial
    file and task retries are idempotent.
    """
    uri = Folder(archives.sparkSession, folder).arrow_uri()

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for batch in batches:
            file_stats = [
                _write_archive(filesystem, root, *(value.as_py() for value in row))
                for row in zip(*batch.columns)
            ]
            sizes = pa.array([size for size, _ in file_stats], pa.int64())
            hashes = pa.array([digest for _, digest in file_stats], pa.string())
            yield batch.drop_columns("content").append_column(
                "size_bytes", sizes
            ).append_column("sha256", hashes)

    return materialize(
        archives.select("run_id", "file_name", "content").mapInArrow(
            write_batches, MANIFEST_ENTRY_SCHEMA
        ),
        "receipts",
    )


def _write_archive(
    filesystem: FileSystem, root: str, run_id: str, file_name: str, content: bytes
) -> tuple[int, str]:
    run_folder = f"{root}/run_id={_encode_path_component(run_id)}"
    temp_path = f"{run_folder}/.{uuid.uuid4().hex}"
    path = f"{run_folder}/{_encode_path_component(file_name)}"
    filesystem.create_dir(run_folder)
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    filesystem.move(temp_path, path)
    with filesystem.open_input_stream(path, compression=None) as file:
        stored_bytes = file.read()
    return len(stored_bytes), hashlib.sha256(stored_bytes).hexdigest()


def _encode_path_component(name: str) -> str:
    """Percent-encode ``name`` if it is unsafe in a path or could be mistaken for an already encoded name."""
    if not re.search(f"{UNSAFE_PATH_PATTERN}|%[0-9A-Fa-f]{{2}}", name):
        return name
    return re.sub(
        f"{UNSAFE_PATH_PATTERN}|%", lambda match: f"%{ord(match[0]):02X}", name
    )
