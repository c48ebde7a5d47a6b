"""Tests for reading, loading and diffing schedule archives. The corrupt archives are synthetic."""

import hashlib
import io
import zipfile
from collections import defaultdict
from itertools import groupby, pairwise, product
from pathlib import Path

import pandas as pd
import pytest
from ridegauge.plans import marts, raw_tables
from ridegauge.plans.incremental import IncrementalTable
from ridegauge.plans.schedule_refresh import refresh_schedule
from ridegauge.queries import archives as queries
from ridegauge.queries.definitions import build_definition_sql
from ridegauge.sources import archives
from ridegauge.sources.feed_folders import read_feed_table
from ridegauge.storage.table import Table
from ridegauge.storage.warehouse import UNREADABLE_ARCHIVES
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.samples import make_archive_rows, make_df, make_zip_archive


def members_by_pandas(content: bytes) -> dict[str, pd.DataFrame] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = [name for name in archive.namelist() if name.endswith(".txt")]
        members = {name: pd.read_csv(archive.open(name), dtype=str) for name in names}
    except (zipfile.BadZipFile, pd.errors.ParserError):
        return None
    return {
        name: pdf.rename(columns=str.lower).where(pd.notna, None)
        for name, pdf in members.items()
    }


def parse_archive_records(
    members: dict[str, pd.DataFrame], table: str, *columns: str
) -> list:
    table_pdfs = [
        pdf for name, pdf in members.items() if Path(name).stem.lower() == table
    ]
    records = [row for pdf in table_pdfs for row in pdf.to_dict("records")]
    return [tuple(map(row.get, columns)) for row in records] if columns else records


def columns_of(members: dict[str, pd.DataFrame]) -> set[tuple[str, str]]:
    return {
        (Path(name).stem.lower(), column)
        for name, pdf in members.items()
        for column in pdf
    }


@pytest.fixture(scope="module")
def histories(tables) -> list[list]:
    """Return each feed's archives, oldest first, with their ``members`` parsed by pandas."""
    archives_pdf = pd.read_parquet(f"{tables}/schedule_archives.parquet").sort_values(
        ["file_name", "run_id"]
    )
    archives_pdf["members"] = archives_pdf.content.map(members_by_pandas)
    return [
        list(feed)
        for _, feed in groupby(
            archives_pdf.itertuples(), lambda archive: archive.file_name
        )
    ]


@pytest.fixture(scope="module")
def successive(histories) -> list[tuple]:
    return [
        pair
        for feed in histories
        for pair in pairwise(archive for archive in feed if archive.members)
    ]


@pytest.fixture(scope="module")
def newest(histories) -> list[dict]:
    return [feed[-1].members for feed in histories if feed[-1].members]


def test_archive_records_match_pandas(spark, tables, histories):
    expected = [
        (archive.archive_id, name, record_no, Path(name).stem.lower(), list(pdf), cells)
        for feed in histories
        for archive in feed
        for name, pdf in (archive.members or {}).items()
        for record_no, cells in enumerate(pdf.values.tolist(), 1)
    ]
    assert_same_rows(queries.read_archive_rows(spark, tables), expected)


def test_loaded_column_profiles_match_latest_archives(spark, tables, newest):
    expected = []
    for table, column in set().union(*map(columns_of, newest)):
        values = pd.Series(
            [
                value
                for members in newest
                for (value,) in parse_archive_records(members, table, column)
            ]
        )
        expected.append((table, column, len(values), values.count(), values.nunique()))
    assert_same_rows(queries.load_schedule_archives(spark, tables), expected)


def test_manifest_flags_changed_archives(spark, tables, histories):
    expected = [
        (
            new.run_id,
            new.file_name,
            len(new.content),
            hashlib.sha256(new.content).hexdigest(),
            old != new.content,
        )
        for feed in histories
        for old, new in zip([None, *(archive.content for archive in feed)], feed)
    ]
    assert_same_rows(queries.snapshot_schedule_archives(spark, tables), expected)


def test_schema_changes_match_column_set_differences(spark, tables, successive):
    expected = [
        (
            new.file_name,
            new.run_id,
            *column,
            "added" if column in columns_of(new.members) else "removed",
        )
        for old, new in successive
        for column in columns_of(old.members) ^ columns_of(new.members)
    ]
    assert_same_rows(queries.archive_schema_changes(spark, tables), expected)


def test_trip_changes_match_row_set_differences(spark, tables, successive):
    def group_by_trip(archive, table, *columns):
        rows_by_trip = defaultdict(set)
        for trip_id, *values in parse_archive_records(
            archive.members, table, "trip_id", *columns
        ):
            rows_by_trip[trip_id].add(tuple(values))
        return rows_by_trip

    expected = []
    for old, new in successive:
        old_trips, new_trips = (
            group_by_trip(archive, "trips", "route_id", "service_id")
            for archive in (old, new)
        )
        old_stop_times, new_stop_times = (
            group_by_trip(
                archive,
                "stop_times",
                "stop_sequence",
                "stop_id",
                "arrival_time",
                "departure_time",
            )
            for archive in (old, new)
        )
        for trip_id in (old_trips.keys() | new_trips.keys()) - {None}:
            changes = {
                "added": not old_trips[trip_id],
                "removed": not new_trips[trip_id],
                "rescheduled": old_stop_times[trip_id] != new_stop_times[trip_id],
                "reassigned": old_trips[trip_id] != new_trips[trip_id],
            }
            if change := next(filter(changes.get, changes), None):
                expected.append(
                    (new.file_name, new.run_id, trip_id, old.run_id, change)
                )
    assert_same_rows(queries.trip_changes_between_runs(spark, tables), expected)


def test_merged_trips_come_from_latest_change_per_feed(spark, tables, histories):
    expected = []
    for feed in histories:
        versions = groupby(
            (archive for archive in feed if archive.members),
            lambda archive: archive.content,
        )
        for latest in [next(copies) for _, copies in versions][-1:]:
            trips = parse_archive_records(
                latest.members, "trips", "trip_id", "route_id", "service_id"
            )
            expected += [(latest.file_name, latest.run_id, *row) for row in trips]
    assert_same_rows(queries.merge_changed_feeds(spark, tables), expected)


@pytest.mark.parametrize("held_bytes", [0, archives.HELD_BYTES])
def test_archive_is_fully_read_or_reported_unreadable(spark, monkeypatch, held_bytes):
    monkeypatch.setattr(archives, "HELD_BYTES", held_bytes)
    monkeypatch.setattr(archives, "BLOCK_RECORDS", 2)
    edge_case_csv = '\ufeffA,b\r\n"x,""y""\nz", 007 \r\n\r\n"NA"\n,na\n'
    valid_members = {
        "in/Stops.txt": edge_case_csv,
        "notes.TXT": "a\n1,2",
        "empty.txt": "",
    }
    corrupt_archives = {
        "cut": make_zip_archive(valid_members)[:-9],
        "long": make_zip_archive(valid_members | {"z.txt": "a\n1\n2\n3,4\n"}),
        "latin": make_zip_archive(valid_members | {"z.txt": "a\né".encode("latin1")}),
        "quote": make_zip_archive(valid_members | {"z.txt": 'a\n"open'}),
    }
    archive_rows = make_archive_rows(
        ("1", "good", make_zip_archive(valid_members)),
        *(("1", name, content) for name, content in corrupt_archives.items()),
    )
    blocks_df = archives.read_blocks(make_df(spark, "schedule_archives", archive_rows))

    records_df = archives.records(blocks_df).select(
        "file_name", "table_name", "record_no", "cells"
    )
    expected_cells = [['x,"y"\nz', " 007 "], [None, None], [None, "na"]]
    assert_same_rows(
        records_df,
        [
            ("good", "stops", record_no, row)
            for record_no, row in enumerate(expected_cells, 1)
        ],
    )
    assert_same_rows(
        archives.get_unreadable_archives(blocks_df).select("file_name"),
        [(name,) for name in corrupt_archives],
    )


def write_archive_folder(folder: Path, **contents: bytes) -> str:
    folder.mkdir()
    for name, content in contents.items():
        (folder / f"{name}.zip").write_bytes(content)
    return str(folder)


def test_load_unions_schemas_and_drops_stale_tables_and_columns(warehouse, tmp_path):
    first_dir = write_archive_folder(
        tmp_path / "1",
        one=make_zip_archive({"t.txt": "a,old\n0,0\n", "gone.txt": "x\n1\n"}),
    )
    members = {
        "one": {"t.txt": "A,b.c\n1,2\n"},
        "two": {"t.txt": "d,a\n3,4\n"},
        "bare": {"t.txt": "e\n"},
    }
    second_dir = write_archive_folder(
        tmp_path / "2",
        bad=b"PK",
        **{name: make_zip_archive(files) for name, files in members.items()},
    )
    for folder in (first_dir, second_dir, second_dir):
        raw_tables.load_archive_folder(warehouse, folder)

    assert warehouse.tables("raw") == ["t"]
    assert warehouse.read("raw/t").columns == ["_file_name", "a", "b.c", "d", "e"]
    assert_same_rows(
        warehouse.read("raw/t"),
        [("one.zip", "1", "2", None, None), ("two.zip", "4", None, "3", None)],
    )
    assert_same_rows(
        warehouse.read(UNREADABLE_ARCHIVES).select("file_name"), [("bad.zip",)]
    )


def test_refresh_writes_nothing_without_archives(spark, tmp_path):
    for folder in (tmp_path / "missing", write_archive_folder(tmp_path / "empty")):
        with pytest.raises(FileNotFoundError):
            refresh_schedule(spark, folder, tmp_path / "out", "1")
    assert not (tmp_path / "out").exists()


def test_refresh_can_be_retried_after_failure(spark, warehouse, tmp_path, monkeypatch):
    stop_times_csv = "trip_id,stop_id,stop_sequence,departure_time\nt,s,1,8:00:00\n"
    content = make_zip_archive(
        {"trips.txt": "trip_id,route_id\nt,A\n", "stop_times.txt": stop_times_csv}
    )
    folder = write_archive_folder(tmp_path / "in", feed=content)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(marts, "publish_feature", lambda *_: 1 / 0)
        refresh_schedule(spark, folder, warehouse.root, "week1")
    assert warehouse.tables("marts") == []

    assert_same_rows(
        refresh_schedule(spark, folder, warehouse.root, "week1"), [("A", 75.0, "")]
    )
    assert (
        Path(warehouse.root, "archives/run_id=week1/feed.zip").read_bytes() == content
    )


def test_snapshot_rerun_leaves_other_runs_unchanged(spark, warehouse):
    archive_rows = make_archive_rows(
        ("1", "a b.zip", b"x"), ("2", "a b.zip", b"x"), ("3", "a b.zip", b"")
    )
    manifest = collect_sorted_rows(
        raw_tables.snapshot_archives(
            warehouse, make_df(spark, "schedule_archives", archive_rows)
        )
    )
    assert [row[-1] for row in manifest] == [True, False, True]
    assert_same_rows(
        raw_tables.snapshot_archives(
            warehouse, make_df(spark, "schedule_archives", archive_rows[1:2])
        ),
        manifest,
    )
    stored_df = archives.read_archive_folder(
        spark, raw_tables.get_archive_folder(warehouse)
    )
    assert_same_rows(stored_df, [tuple(row.values())[1:] for row in archive_rows])


def test_snapshot_rerun_deletes_stale_files_and_leaves_safe_names_unescaped(
    spark, warehouse
):
    safe_names = ["a b.zip", "Zürich+1 100%.zip"]
    unsafe_names = ["a%20b.zip", "../up.zip", "_a:b.zip"]
    for names in ([*safe_names, "gone.zip"], safe_names + unsafe_names):
        archive_rows = make_archive_rows(*(("1", name, b"x") for name in names))
        raw_tables.snapshot_archives(
            warehouse, make_df(spark, "schedule_archives", archive_rows)
        )
    archive_dir = raw_tables.get_archive_folder(warehouse)
    assert all(
        Path(archive_dir, "run_id=1", name).read_bytes() == b"x" for name in safe_names
    )
    for folder in (archive_dir, f"{archive_dir}/run_id=1"):
        assert_same_rows(
            archives.read_archive_folder(spark, folder),
            [("1", name, b"x") for name in names],
        )


def test_load_handles_name_collision_with_source_file_column(warehouse, tmp_path):
    folder = write_archive_folder(
        tmp_path / "in",
        one=make_zip_archive({"t.txt": "_FILE_NAME,__file_name\n1,2\n"}),
    )
    loaded_tables = raw_tables.load_archive_folder(warehouse, folder)
    assert_same_rows(loaded_tables["t"], [("one.zip", "2", "1")])
    profile_df = raw_tables.profile_columns(warehouse, loaded_tables)
    assert_same_rows(
        profile_df, [("t", name, 1, 1, 1) for name in ("_file_name", "__file_name")]
    )


def test_backlog_runs_are_merged_individually_in_order(spark, warehouse, monkeypatch):
    merged_runs = []
    monkeypatch.setattr(
        IncrementalTable,
        "merge",
        lambda _, run_df: merged_runs.append(
            collect_sorted_rows(run_df.select("run_id"))
        ),
    )
    archive_rows = make_archive_rows(*((run_id, "feed", b"") for run_id in "315264"))
    IncrementalTable(warehouse).merge_runs(
        make_df(spark, "schedule_archives", archive_rows)
    )
    assert merged_runs == [[(run_id,)] for run_id in "123456"]


def test_failed_merge_leaves_no_feed_partially_replaced(spark, warehouse, monkeypatch):
    def make_run_df(run_id, **trips_by_feed):
        archive_rows = make_archive_rows(
            *(
                (run_id, feed, make_zip_archive({"trips.txt": f"trip_id\n{ids}"}))
                for feed, ids in trips_by_feed.items()
            )
        )
        return make_df(spark, "schedule_archives", archive_rows)

    def read_loaded_trips():
        return table.read().select("file_name", "loaded_run_id", "trip_id")

    table = IncrementalTable(warehouse)
    table.merge(make_run_df("1", same="s", changed="old", emptied="e"))
    second_run_df = make_run_df("2", same="s", changed="new", emptied="")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "upsert", lambda *_: 1 / 0)
        table.merge(second_run_df)
    assert_same_rows(
        read_loaded_trips(),
        [("same", "1", "s"), ("changed", "1", "old"), ("emptied", "1", "e")],
    )

    table.merge(second_run_df)
    table.merge(second_run_df)
    table.compact()
    assert_same_rows(read_loaded_trips(), [("same", "1", "s"), ("changed", "2", "new")])
    assert table.rows.read().count() == 2


def test_multi_run_merge_matches_sequential_merges(spark, warehouse):
    contents = {
        trip_id: make_zip_archive({"trips.txt": f"trip_id\n{trip_id}"})
        for trip_id in "ab"
    } | {"x": b"cut off"}
    feeds = ["".join(history) for history in product("abx-", repeat=4)]
    feed_archives = [
        (f"{run}", feed, contents[version])
        for feed in feeds
        for run, version in enumerate(feed)
        if version != "-"
    ]
    table = IncrementalTable(warehouse)
    for run_filter in ("run_id = '0'", "run_id > '0'"):
        table.merge(
            make_df(
                spark, "schedule_archives", make_archive_rows(*feed_archives)
            ).filter(run_filter)
        )

    expected = {}
    for feed in feeds:
        for run, version in enumerate(feed):
            if version in "ab" and (
                feed not in expected or expected[feed][2] != version
            ):
                expected[feed] = feed, f"{run}", version
    assert_same_rows(
        table.read().select("file_name", "loaded_run_id", "trip_id"),
        list(expected.values()),
    )


def test_feed_folders_are_unioned_by_column_name(spark, tmp_path):
    csv_by_feed = {
        "one": '\ufeffA,"B"\r\n007,"x,""y""\nz"\r\n',
        "two words": "c,a\n sp ,NA\n,\nback\\slash,#1\n",
    }
    for feed, text in csv_by_feed.items():
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "t.txt").write_bytes(text.encode())
    expected = [
        ("one", "007", 'x,"y"\nz', None),
        ("two words", None, None, " sp "),
        ("two words", None, None, None),
        ("two words", "#1", None, "back\\slash"),
    ]
    assert_same_rows(
        read_feed_table(spark, tmp_path, "t").select("feed_id", "a", "b", "c"), expected
    )
    for folder, table in ((tmp_path, "other"), (tmp_path / "missing", "t")):
        with pytest.raises(FileNotFoundError):
            read_feed_table(spark, folder, table)


def test_large_feed_file_is_split_into_partitions_unless_multiline(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", "2k")
    value_by_feed = {"plain": 'a, "b"', "wrapped": "a\nb"}
    for feed, value in value_by_feed.items():
        (tmp_path / feed).mkdir()
        pd.DataFrame({"id": range(1000), "text": value}).to_csv(
            tmp_path / feed / "t.txt", index=False
        )
    df = read_feed_table(spark, tmp_path, "t", large_bytes=2048)
    assert_same_rows(
        df,
        [
            (feed, f"{i}", value)
            for feed, value in value_by_feed.items()
            for i in range(1000)
        ],
    )
    partition_counts = dict(
        collect_sorted_rows(
            df.selectExpr("feed_id", "spark_partition_id()")
            .distinct()
            .groupBy("feed_id")
            .count()
        )
    )
    assert partition_counts["plain"] > 4 and partition_counts["wrapped"] == 1
