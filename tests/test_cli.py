"""End-to-end tests for the CLI commands, chained as a user would run them."""

import shutil
from pathlib import Path

import pytest

from adtally.catalog import all_queries
from adtally.cli import batch, live, main
from adtally.streaming.dashboards import read_current_rates
from tests import traffic
from tests.results import assert_same_rows, expected_result, collect_sorted_rows
from tests.traffic import HOUR, SECOND, START

EVENTS = [
    ("u", "A", "impression", START),
    ("v", "A", "impression", START + SECOND),
    ("u", "A", "click", START + 2 * SECOND),
    ("w", "B", "impression", START + HOUR),
    ("x", "C", "click", START + HOUR),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Return the CLI input options. The ``publish`` command creates the topic directories."""
    root = tmp_path_factory.mktemp("commands")
    history = traffic.history(EVENTS)
    signals = [(0, "A", False, START)]
    tables = {
        "ad_events": history,
        "ad_signals": signals,
        "ad_catalog": [("A", 1), ("B", 1)],
    }
    data_dir = traffic.write_tables(root / "data", **tables)
    main(
        [
            "publish",
            f"--history={data_dir}/ad_events.parquet",
            f"--output={root}",
            "--drain",
        ]
    )
    return {
        "impressions": f"{root}/topics/topic=impressions",
        "clicks": f"{root}/topics/topic=clicks",
        "history": f"{data_dir}/ad_events.parquet",
        "signals": f"{data_dir}/ad_signals.parquet",
        "catalog": f"{data_dir}/ad_catalog.parquet",
        "data": data_dir,
        "name": "ctr_time_rollup",
    }


def run(name, inputs, output, *extra_args):
    [command] = [
        command for command in (*live.COMMANDS, *batch.COMMANDS) if command.name == name
    ]
    values = {**inputs, "output": output, "trigger": 0.1, "partitions": 1}
    options = [
        f"--{option}={values[option]}" for option in command.options if option in values
    ]
    main(
        [
            name,
            *options,
            *(["--drain"] if "drain" in command.options else []),
            *extra_args,
        ]
    )


@pytest.mark.parametrize(
    "name", [c.name for c in (*live.COMMANDS, *batch.COMMANDS) if c.options]
)
def test_every_command_runs(inputs, tmp_path, name):
    run(name, inputs, tmp_path / "output")
    assert any(tmp_path.rglob("*.parquet")) or any(tmp_path.rglob("commits/0"))


def test_windowed_ctr_prints_each_closed_window(inputs, tmp_path, capsys):
    run("windowed-ctr", inputs, tmp_path, "--console", "--window=30", "--slide=10")
    assert capsys.readouterr().out.splitlines() == ["Ad: A Clickthrough: 0.5"] * 3


def test_wall_clock_windows_close_while_topics_are_idle(inputs, tmp_path, capsys):
    options = [f"--{topic}={inputs[topic]}" for topic in ("impressions", "clicks")]
    options += ["--window=2", "--slide=1", "--run-seconds=15", "--partitions=1"]
    main(
        ["windowed-ctr", "--wall-clock", "--console", f"--output={tmp_path}", *options]
    )
    assert sorted(capsys.readouterr().out.splitlines()) == [
        "Ad: A Clickthrough: 0.5",
        "Ad: A Clickthrough: 0.5",
        "Ad: B Clickthrough: 0.0",
        "Ad: B Clickthrough: 0.0",
    ]


def test_serving_table_is_marked_stale_during_outage(spark, inputs, tmp_path):
    options = [f"--{topic}={inputs[topic]}" for topic in ("impressions", "clicks")]
    options += ["--window=1", "--slide=1", "--run-seconds=12", "--partitions=1"]
    main(["current-ctr", "--wall-clock", f"--output={tmp_path}", *options])
    current_rates_df = read_current_rates(spark, str(tmp_path))
    assert collect_sorted_rows(current_rates_df.select("ad_id", "stale")) == [
        ("A", True),
        ("B", True),
    ]


def test_smoothed_ctr_prints_each_signal(inputs, tmp_path, capsys):
    run("smoothed-ctr", inputs, tmp_path, "--console", "--alpha=0.5")
    assert sorted(capsys.readouterr().out.splitlines()) == [
        "Ad: A Clickthrough: 0.0",
        "Ad: A Clickthrough: 0.0",
        "Ad: A Clickthrough: 1.3333333333333333",
        "Ad: B Clickthrough: 0.0",
    ]


def test_from_latest_skips_backlog_only_on_first_start(spark, inputs, tmp_path):
    clicks_dir = shutil.copytree(inputs["clicks"], tmp_path / "clicks")
    inputs = {**inputs, "clicks": clicks_dir}
    output = tmp_path / "output"
    run("land", inputs, output, "--from-latest")
    shutil.copyfile(
        next(Path(clicks_dir).glob("part-*")), clicks_dir / "while-down.parquet"
    )
    run("land", inputs, output, "--from-latest")
    landed_df = spark.read.parquet(f"{output}/events").select("kind", "seq")
    assert collect_sorted_rows(landed_df) == [("click", 2), ("click", 4)]


def test_query_command_writes_named_query_result(spark, awkward_dir, tmp_path):
    run("query", {"name": "attributed_ctr", "data": awkward_dir}, tmp_path / "result")
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(result_df, expected_result(awkward_dir, "plans/attributed_ctr"))


def test_list_command_prints_all_queries(spark, capsys):
    main(["list"])
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == sorted(all_queries())


@pytest.mark.parametrize(
    "name, message", [("query", "no query"), ("windowed-ctr", "--kafka")]
)
def test_invalid_arguments_exit_with_error_message(spark, tmp_path, name, message):
    with pytest.raises(SystemExit, match=message):
        run(name, {"name": "unheard of", "data": tmp_path}, tmp_path)
