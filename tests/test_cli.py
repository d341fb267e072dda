from pathlib import Path

import pytest

from ledgerloom import cli
from ledgerloom.schema import CRON_JOB_LOGS, DAILY_SALES_SUMMARY
from ledgerloom.sources.intake import open_state
from ledgerloom.sources.tables import scan_table
from tests.support import at, day, values


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_job_uses_clock_option_and_report_reads_its_state(
    spark, extract, state_dir, tmp_path, capsys
):
    data_dir = extract(
        invoices=[{"due_date": day("2024-01-01")}, {"due_date": day("2024-01-02")}]
    )
    options = [
        "--state-dir",
        state_dir,
        "--clock",
        "2024-01-03T06:00+07:00",
        "--jobs",
        "job_mark_overdue_invoices",
    ]
    cli.main(["run_maintenance_cycle", data_dir, *options])
    assert "1 invoice(s) marked overdue" in capsys.readouterr().out

    cli.main(["list_overdue_invoices", state_dir, "--output", str(tmp_path / "report")])
    assert values(spark.read.parquet(str(tmp_path / "report")), "id") == [1]


def test_clock_defaults_to_now(spark, extract, tmp_path):
    data_dir = extract(
        invoices=[{"due_date": day("2025-08-01")}, {"due_date": day("2999-01-01")}]
    )
    cli.main(["mark_overdue_invoices", data_dir, "--output", str(tmp_path / "out")])
    assert values(spark.read.parquet(str(tmp_path / "out")), "id", "marked") == [
        (1, True),
        (2, False),
    ]


def test_refresh_uses_lookback_option_and_writes_one_audit_row(
    spark, extract, state_dir
):
    data_dir = extract(
        sales_orders=[
            {"order_date": at(text)}
            for text in ("2025-06-25", "2027-01-03", "2027-01-04")
        ]
    )
    options = [
        "--state-dir",
        state_dir,
        "--clock",
        "2027-01-06T01:00",
        "--lookback-days",
        "2",
    ]
    cli.main(["refresh_daily_sales_summary", data_dir, *options])
    assert values(
        scan_table(spark, state_dir, DAILY_SALES_SUMMARY), "summary_date"
    ) == [day("2027-01-04")]
    audit_rows = values(
        scan_table(spark, state_dir, CRON_JOB_LOGS), "run_at", "message"
    )
    assert audit_rows == [(at("2027-01-06 01:00"), "summary upserted for last 2 days")]


@pytest.mark.parametrize("command", ["resume_after_outage", "reclaim_expired_history"])
def test_clock_advancing_commands_reject_existing_state_dir(
    spark, extract, state_dir, command
):
    data_dir = extract()
    open_state(spark, data_dir, state_dir)
    with pytest.raises(FileExistsError):
        cli.main([command, data_dir, "--state-dir", state_dir])


def test_rejects_unknown_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run_maintenance_cycle", "anywhere", "--jobs", "job_unknown"])
    assert "job_cleanup" in capsys.readouterr().err


def test_help_and_readme_list_all_entry_points(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name
        for name in cli.discover_entry_points()
        if name not in help_text or f"`{name}`" not in readme
    ] == []
