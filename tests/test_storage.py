from pathlib import Path

import pytest
from pyspark.sql.functions import col, lower, upper

from ridegauge.session import create_literal_df
from ridegauge.storage import scratch
from ridegauge.storage.table import Layout, Table


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, "id int, text string")


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    partitioned_table = Table(spark, tmp_path / "table", Layout("tens", "id div 10"))
    partitioned_table.replace(rows((1, "a"), (2, "b"), (11, "c"), (None, "d")))
    return partitioned_table


def read_sorted_text(table: Table) -> str:
    return "".join(sorted(row.text for row in table.read().collect()))


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(40).selectExpr(
        "int(id) AS id", "if(id < 39, 'x', raise_error('stopped')) AS text"
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df)
    assert read_sorted_text(table) == "abcd"


def test_reads_use_snapshot_isolation(table, rows):
    snapshot_df = table.read()
    table.replace(rows((5, "z")))
    assert snapshot_df.count() == 4 and read_sorted_text(table) == "z"


def test_upsert_rewrites_only_affected_partitions(table, rows):
    unaffected_files = set(table.read({1, None}).inputFiles())
    table.upsert(rows((2, "B"), (25, "e")), ["id"])
    assert read_sorted_text(table) == "Bacde"
    assert unaffected_files < set(table.read().inputFiles())
    assert [Path(folder).name for folder in table.obsolete_folders()] == ["tens=0"]


def test_rewrite_into_another_partition_preserves_its_existing_rows(table):
    table.rewrite(lambda df: df.withColumn("id", col("id") + 12), {0})
    assert read_sorted_text(table) == "abcd" and table.partitions() == {1, None}


def test_append_is_idempotent_for_committed_batch_ids(table, rows):
    for text, batch_ids in [
        ("x", {"one": 0}),
        ("x", {"one": 0}),
        ("y", {"one": 1}),
        ("z", {"other": 0}),
    ]:
        assert table.append(rows((31, text)), batch_ids) == {3}
    assert read_sorted_text(table) == "abcdxyz"


def test_concurrent_writers_conflict_only_when_rewriting_same_partition(table, rows):
    def rewrite_with_concurrent_write(concurrent_write, convert_case):
        def transform(df):
            concurrent_write()
            return df.withColumn("text", convert_case("text"))

        table.rewrite(transform, {0})

    rewrite_with_concurrent_write(lambda: table.append(rows((3, "e"))), upper)
    assert read_sorted_text(table) == "ABcde"
    rewrite_with_concurrent_write(lambda: table.upsert(rows((12, "f")), ["id"]), lower)
    assert read_sorted_text(table) == "abcdef"
    with pytest.raises(FileExistsError):
        rewrite_with_concurrent_write(
            lambda: table.upsert(rows((4, "g")), ["id"]), upper
        )
    assert read_sorted_text(table) == "abcdefg"


def test_commit_retries_with_next_version_after_version_conflict(
    table, rows, monkeypatch
):
    original_publish = Table._publish

    def publish_after_concurrent_commit(self, version):
        monkeypatch.undo()
        table.drop_partitions({1})
        return original_publish(self, version)

    monkeypatch.setattr(Table, "_publish", publish_after_concurrent_commit)
    table.upsert(rows((2, "B")), ["id"])
    assert read_sorted_text(table) == "Bad"


def test_file_compaction_preserves_rows_and_committed_batch_ids(table, rows):
    for _ in range(2):
        table.append(rows((3, "e")), {"stream": 0})
        table.merge_files()
    assert read_sorted_text(table) == "abcde" and len(table.read().inputFiles()) == 3


def test_log_table_appends_without_shuffle_and_can_be_compacted(spark, tmp_path):
    log_table = Table(
        spark, tmp_path / "log", Layout("hundreds", "id div 100", log=True)
    )
    for _ in range(2):
        log_table.append(spark.range(0, 40, numPartitions=4))
    assert len(log_table.read().inputFiles()) == 8
    log_table.merge_files()
    assert len(log_table.read().inputFiles()) == 1 and log_table.read().count() == 80


def test_append_rejects_schema_mismatch(table, rows):
    with pytest.raises(ValueError):
        table.append(rows((1, "a")).drop("text"))


def test_reading_dropped_table_raises(table):
    table.drop()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_untrusted_table_names_cannot_escape_warehouse_directory(warehouse, rows):
    for name in ("../up", "_hidden", "a b*"):
        assert (
            warehouse.table(f"raw/{name}").replace(rows((1, name))).first().text == name
        )
    assert sorted(warehouse.tables("raw")) == ["../up", "_hidden", "a b*"]


def test_scratch_data_uses_checkpoint_dir_and_retains_only_final_state(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    final_df = scratch.iterate_until_converged(
        spark.range(1),
        lambda state: state.selectExpr("id + 1 AS id"),
        lambda state: state.first().id == 2,
        "counter",
    )
    with scratch.materialized(final_df, "counter") as materialized_df:
        assert (
            materialized_df.first().id == 2
            and len(list(checkpoint_dir.glob("counter-*"))) == 2
        )
    assert len(list(checkpoint_dir.glob("counter-*"))) == 1
