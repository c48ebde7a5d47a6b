import shutil

import pytest

from ridegauge.cli import main
from ridegauge.plans.incremental import IncrementalTable
from ridegauge.queries.catalog import get_all_queries
from ridegauge.queries.definitions import build_definition_sql
from ridegauge.storage import warehouse as names
from tests.compare import assert_same_rows, run_sql
from tests.samples import make_zip_archive


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )


def test_describe_prints_details_for_every_query(capsys):
    for name in get_all_queries():
        main(["describe", name])
        assert len(capsys.readouterr().out.splitlines()) > 2, name


def test_status_fails_until_scores_are_published(warehouse):
    with pytest.raises(SystemExit, match="no route scores"):
        main(["status", "--warehouse", warehouse.root])


def test_unknown_query_is_rejected():
    with pytest.raises(SystemExit):
        main(["query", "nothing", "--tables", "anywhere"])


def test_missing_input_is_reported_without_traceback(warehouse, tmp_path):
    with pytest.raises(SystemExit, match="nowhere does not exist"):
        main(
            [
                "refresh-schedule",
                "--archives",
                f"{tmp_path}/nowhere",
                "--warehouse",
                warehouse.root,
            ]
        )


def test_query_writes_result_to_output_path(spark, small_tables, tmp_path):
    main(
        [
            "query",
            "latest_route_risk",
            "--tables",
            small_tables,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        run_sql(build_definition_sql("latest_route_risk"), small_tables),
    )


def test_query_parameters_can_be_set(spark, small_tables, tmp_path):
    command = [
        "query",
        "service_date_frequency",
        "--tables",
        small_tables,
        "--output",
        f"{tmp_path}/out",
    ]
    for invalid_param in ("first=soon", "days=1"):
        with pytest.raises(SystemExit, match=invalid_param):
            main([*command, "--set", invalid_param])
    main([*command, "--set", "first=2026-05-13", "--set", "last=2026-05-13"])
    first_day_df = spark.read.parquet(f"{tmp_path}/out").selectExpr(
        "string(date(min(hour_start)))"
    )
    assert_same_rows(first_day_df, [("2026-05-13",)])


def test_stream_once_processes_files_in_landing_folder(
    small_tables, warehouse, tmp_path
):
    (tmp_path / "landing").mkdir()
    shutil.copy(f"{small_tables}/feed_messages.parquet", tmp_path / "landing")
    path_args = [
        "--folder",
        f"{tmp_path}/landing",
        "--checkpoint",
        f"{tmp_path}/progress",
        "--warehouse",
        warehouse.root,
    ]
    main(["stream", "trip-sessions", "--once", *path_args])
    assert_same_rows(
        warehouse.read(names.TRIP_SESSIONS),
        run_sql(build_definition_sql("stream_trip_sessions"), small_tables),
    )


def test_merge_feeds_reads_folder_partitioned_by_run_id(warehouse, tmp_path):
    for run_id, feed, trip_id in [
        ("1", "a", "old"),
        ("1", "b", "same"),
        ("2", "a", "new"),
        ("2", "b", "same"),
    ]:
        run_dir = tmp_path / "downloads" / f"run_id={run_id}"
        run_dir.mkdir(parents=True, exist_ok=True)
        (run_dir / f"{feed}.zip").write_bytes(
            make_zip_archive({"trips.txt": f"trip_id\n{trip_id}\n"})
        )
    main(
        [
            "merge-feeds",
            "--archives",
            f"{tmp_path}/downloads",
            "--warehouse",
            warehouse.root,
        ]
    )
    merged_df = IncrementalTable(warehouse).read()
    assert_same_rows(
        merged_df.select("trip_id", "loaded_run_id"), [("new", "2"), ("same", "1")]
    )
