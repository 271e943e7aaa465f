"""Test job config files and CLI commands."""

import re
from pathlib import Path

import pytest

from streamwatch.catalog import JOBS, QUERIES, REPORTS
from streamwatch.cli import main
from streamwatch.job_files import JobFile
from streamwatch.streaming.tables import SnapshotTable
from tests.support import as_multiset, make_order_message, rows, write_tables

EXAMPLES = sorted((Path(__file__).parents[1] / "examples").glob("*.toml"))

SUCCESS_RATES_CONFIG = """
job = "success_rates"
run = { checkpoint = "${HERE}/checkpoint", until = "end-of-input" }
options = { success = "7" }
outputs.sink = { kind = "table", path = "${HERE}/out" }

[inputs.orders]
kind = "table_stream"
data_dir = "${HERE}"
name = "order_messages"
decode_orders = true
"""

SNAPSHOT_CONFIG = """
job = "snapshot_merchants"
inputs.merchants = { kind = "parquet", path = "${HERE}/merchant_filter.parquet" }
outputs.sink = { kind = "table", path = "${HERE}/out" }
"""


@pytest.fixture
def here(spark, tmp_path, monkeypatch):
    """Return a folder of test tables and patch the CLI to use the suite's Spark session."""
    orders = [make_order_message("a", "7", 1), make_order_message("b", "2", 2)]
    listings = [(1, "1", "m1"), (2, "0", "m2")]
    write_tables(tmp_path, {"order_messages": orders, "merchant_filter": listings})
    monkeypatch.setenv("HERE", str(tmp_path))
    monkeypatch.setattr("streamwatch.cli.build_session", lambda *_: spark)
    return tmp_path


def run_job_config(folder, config_text):
    (folder / "job.toml").write_text(config_text)
    main(["run", str(folder / "job.toml")])


@pytest.mark.parametrize("example", EXAMPLES, ids=lambda path: path.stem)
def test_examples_are_valid(example, monkeypatch):
    # Use dummy values for addresses and credentials.
    for name in re.findall(r"\$\{(\w+)\}", example.read_text()):
        monkeypatch.setenv(name, "made-up")
    job_file = JobFile.load(str(example))
    assert job_file.job == example.stem
    assert "made-up" not in repr(job_file)


def test_runs_streaming_job_from_config_file(spark, here):
    run_job_config(here, SUCCESS_RATES_CONFIG)
    rates_df = spark.read.parquet(str(here / "out"))
    assert rows(rates_df, "window_start", "merchant_id", "success_rate") == as_multiset(
        (0, "m1", 0.5)
    )


def test_report_overwrites_previous_result(spark, here):
    run_job_config(here, SNAPSHOT_CONFIG)
    run_job_config(here, SNAPSHOT_CONFIG)
    assert rows(SnapshotTable(str(here / "out")).read(spark)) == as_multiset(
        (1, "1", "m1")
    )


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        ('"success_rates"', '"nothing"', "unknown job 'nothing'"),
        ('"table_stream"', '"pigeon"', "unknown source 'pigeon'"),
        ('kind = "table",', "", "unknown output None"),
        ('"end-of-input"', '"soon"', "unknown end 'soon'"),
        ("success =", "sucess =", "unexpected keyword argument 'sucess'"),
        ("inputs.orders", "inputs.events", "missing a required argument: 'orders'"),
        (
            "data_dir =",
            "folder =",
            "inputs.orders: missing a required argument: 'data_dir'",
        ),
        ("${HERE}/out", "${NOT_SET_ANYWHERE}", "NOT_SET_ANYWHERE is not set"),
        ("job =", "job", "cannot read"),
    ],
)
def test_invalid_config_exits_with_descriptive_error(
    here, capsys, right, wrong, complaint
):
    with pytest.raises(SystemExit):
        run_job_config(here, SUCCESS_RATES_CONFIG.replace(right, wrong))
    assert complaint in capsys.readouterr().err


def test_query_command_writes_result(spark, here):
    main(
        ["query", "order_json_decode", "--data", str(here), "--out", str(here / "out")]
    )
    assert rows(spark.read.parquet(str(here / "out")), "id") == as_multiset(
        ("a",), ("b",)
    )


def test_list_command_prints_all_jobs_reports_and_queries(capsys):
    main(["list"])
    output = capsys.readouterr().out
    assert not [
        name for name in [*JOBS, *REPORTS, *QUERIES] if f"\n  {name}" not in output
    ]


def test_describe_command_prints_summary_and_options(capsys):
    assert len({*JOBS, *REPORTS, *QUERIES}) == len(JOBS) + len(REPORTS) + len(QUERIES)
    main(["describe", "throttled_alerts"])
    output = capsys.readouterr().out
    assert (
        output.startswith("Alert on a source's first error")
        and "  pause = 300" in output
    )
