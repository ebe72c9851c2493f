"""Tests for the CLI and the session's shared folder."""

from unittest.mock import Mock

import pytest

from barloom import session
from barloom.cli import STREAMS, main
from barloom.jobs.reports import REPORT
from barloom.plans.catalog import QUERIES
from barloom.sources.store import Store
from tests.comparison import assert_matches_definition


@pytest.fixture
def folders(spark, awkward, tmp_path) -> list[str]:
    return ["--data", awkward, "--store", str(tmp_path / "store"), "--take-over"]


def test_load_companies_only(spark, folders, awkward, tmp_path, capsys):
    main(["load", "20230830", "-c", *folders])
    stdout = capsys.readouterr().out
    assert "company_info" in stdout and "daily_price" not in stdout
    companies_path = str(tmp_path / "companies")
    main(
        ["sql", "SELECT * FROM company_info", *folders[2:4], "--output", companies_path]
    )
    assert_matches_definition(
        spark.read.parquet(companies_path), "load_company_info", awkward
    )


def test_repair_then_sql_with_bind_parameter(folders, capsys):
    main(["repair", "20230830", *folders])
    assert "daily_agent" in capsys.readouterr().out
    statement = "SELECT DISTINCT code FROM daily_price WHERE code = :code"
    main(["sql", statement, *folders[2:4], "--bind", "code=00004K0"])
    assert "00004K0" in capsys.readouterr().out


def test_csv_report_then_screen_and_review(spark, folders, awkward, tmp_path):
    report_path = str(tmp_path / "report")
    picks_path = str(tmp_path / "picks")
    main(
        [
            "analyse",
            "2023-08-10",
            "-r",
            "-s",
            *folders,
            "--output",
            report_path,
            "--format",
            "csv",
        ]
    )
    main(["analyse", "2023-08-10", "-s", *folders, "--output", picks_path])
    exported_df = spark.read.csv(
        report_path, REPORT.schema, header=True, enforceSchema=False, nullValue="-"
    )
    assert_matches_definition(exported_df, "flow_correlation_report", awkward)
    assert_matches_definition(
        spark.read.parquet(picks_path), "buy_power_screen", awkward
    )

    stored_picks_path = str(tmp_path / "filed")
    review_path = str(tmp_path / "reviewed")
    statement = "SELECT * EXCEPT (base_date) FROM buy_power_screens"
    main(["sql", statement, *folders[2:4], "--output", stored_picks_path])
    assert_matches_definition(
        spark.read.parquet(stored_picks_path), "buy_power_screen", awkward
    )
    main(["load", "20230830", "-p", *folders])
    main(["review", "20230817", *folders[2:4], "--output", review_path])
    assert_matches_definition(
        spark.read.parquet(review_path), "filed_pick_returns", awkward
    )


@pytest.mark.parametrize("command", ["load", "analyse"])
def test_command_without_action_flags_exits_with_error(folders, command):
    with pytest.raises(SystemExit, match="choose"):
        main([command, "20230830", *folders])


@pytest.mark.parametrize("name", STREAMS)
def test_stream_starts_and_commits_checkpoint(folders, tmp_path, name):
    main(["stream", name, *folders])
    assert list(tmp_path.glob("store/progress/*/commits/0"))


def test_query_applies_known_parameters_and_rejects_unknown(spark, awkward, capsys):
    main(["query", "market_snapshot", "--data", awkward, "--set", "day=20220503"])
    assert "2022-05-03" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no parameter colour"):
        main(["query", "macd", "--data", awkward, "--set", "colour=red"])


@pytest.mark.parametrize(
    ("command", "table", "result"),
    [
        (["catch-up", "20230830"], "flows", "backfill_daily_agent"),
    ],
)
def test_other_load_commands_match_definitions(
    spark, folders, awkward, tmp_path, command, table, result
):
    main([*command, *folders])
    store = Store(spark, str(tmp_path / "store"))
    assert_matches_definition(getattr(store, table).read(), result, awkward)


def test_list_queries_prints_catalog(capsys):
    main(["list-queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def mock_cluster_session(folder: str | None) -> Mock:
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(sparkContext=context, conf={session.SHARED_FOLDER_SETTING: folder})


def test_cluster_session_requires_configured_shared_folder():
    assert session.new_work_folder(mock_cluster_session("/shared/"), "x").startswith(
        "/shared/barloom-x"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(mock_cluster_session(None))
