"""Tests for the CLI and the session helpers it relies on."""

from datetime import date, datetime, time
from types import SimpleNamespace

import pytest

from riskframe import cli, folders
from riskframe.operators.screening import ScreeningPolicy
from riskframe.operators.users import UserRiskPolicy
from riskframe.session import run_concurrently
from tests.support import read_parquet_rows


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.available_queries())
    assert all(line.endswith(".") for line in lines)


def test_parse_options_returns_typed_values():
    raw_options = [
        "limit=7",
        "horizon=2 days",
        "day=2025-04-21",
        "now=2025-04-21T10:00",
        "start=06:30",
    ]
    assert cli.parse_options([*raw_options, 'policy.blacklist=["A"]']) == {
        "limit": 7,
        "horizon": "2 days",
        "day": date(2025, 4, 21),
        "now": datetime(2025, 4, 21, 10),
        "start": time(6, 30),
        "policy": ScreeningPolicy(blacklist=["A"]),
    }
    assert cli.parse_options(["policy.blocked_from=0.9"]) == {
        "policy": UserRiskPolicy(blocked_from=0.9)
    }


@pytest.mark.parametrize(
    "option", ["--set=limit", "--set=policy.unknown=1", "--target=nothing-to-keep"]
)
def test_invalid_option_exits_with_usage_error(option):
    with pytest.raises(SystemExit):
        cli.main(["run", "top_risk_users", "--data", "unused", option])


def test_directory_commands_print_results(spark, tmp_path, capsys):
    for command, content, expected_output in [
        (["merge-employees"], "h\n7,Made-up Co,Ann,,2\n", "Made-up Co"),
        (["watch", "--ingest"], "amount,transaction_id\n12.5,TXN_1\n", "TXN_1"),
    ]:
        input_dir = tmp_path / command[0]
        input_dir.mkdir()
        (input_dir / "file.csv").write_text(content)
        cli.main([*command, str(input_dir), "--target", f"{input_dir}-target"])
        assert expected_output in capsys.readouterr().out


def test_fetch_alerts_on_non_http_url(spark, tmp_path, target):
    (tmp_path / "urls.txt").write_text("not a url\n\n")
    cli.main(
        ["fetch", str(tmp_path / "urls.txt"), "--target", target, "--set", "tasks=1"]
    )
    assert read_parquet_rows(spark, f"{target}/alerts") == [("not a url", 1, None)]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch/"}, sparkContext=context
    )
    assert folders.new_scratch_dir(configured_session, "work").startswith(
        "hdfs:///scratch/riskframe/work-"
    )


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with folders.temporary_tables(spark, "test") as save:
        (file,) = save(spark.range(3, numPartitions=1)).inputFiles()
        assert folders.glob(spark, file)
    assert not folders.glob(spark, file)


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
