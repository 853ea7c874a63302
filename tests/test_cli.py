"""End-to-end tests of the CLI commands, from argument parsing to stored output."""

import pytest

from bridgeflow import cli
from bridgeflow.bridges import BRIDGES
from bridgeflow.models.versions import latest_version
from tests.compare import values
from tests.rows import (
    across_deposit,
    across_fill,
    address,
    day,
    feed_event,
    write_table,
)


def test_runs_individual_layers(spark, make_inputs, warehouse):
    input_dir = make_inputs(
        raw_logs=[across_deposit(1), across_deposit(2, at=day(9))]
    ).folder
    common_args = [
        "--input",
        input_dir,
        "--output",
        warehouse.root,
        "--start-date",
        "2026-08-10",
    ]
    cli.main(["daily", *common_args, "--stop-after", "stage_logs"], spark)
    cli.main(["flows", "across", *common_args], spark)
    assert values(warehouse.read_flows(BRIDGES), "correlation_id") == [("2",)]
    assert not warehouse.ledger.exists()


def test_daily_run_reads_per_chain_tables_and_reports_use_stored_output(
    spark, make_inputs, warehouse, tmp_path
):
    chain_args = []
    events = {"ethereum": across_deposit(1), "polygon": across_fill(1, at=day(3))}
    for chain, event in events.items():
        paths = [
            tmp_path / chain / f"{name}.parquet" for name in ("logs", "transactions")
        ]
        write_table(
            paths[0], "raw_logs", [event | {"chain": None, "ingested_at": None}]
        )
        write_table(paths[1], "raw_transactions", [])
        chain_args += ["--chain", chain, *map(str, paths)]
    tokens_csv = tmp_path / "tokens.csv"
    header = "token_address,blockchain,symbol,decimals"
    tokens_csv.write_text(f"{header}\n{address('usd')},ethereum,USD,3\n")
    io_args = ["--input", make_inputs().folder, "--output", warehouse.root]
    cli.main(
        [
            "daily",
            *io_args,
            *chain_args,
            "--tokens-csv",
            str(tokens_csv),
            "--retry-delay",
            "0",
        ],
        spark,
    )
    cli.main(["check-keys", "--output", warehouse.root], spark)

    def run_report(name: str, now: str):
        path = str(tmp_path / f"{name}-{now}")
        cli.main(
            ["report", name, "--output", warehouse.root, "--now", now, "--save", path],
            spark,
        )
        return spark.read.parquet(path)

    columns = "destination_chain", "pending_count", "volume"
    assert values(run_report("period", "2026-08-08"), *columns) == [
        ("polygon", 1, 2000)
    ]
    assert values(run_report("period", "2026-08-20"), *columns) == [
        ("polygon", 0, 2000)
    ]
    assert not any(
        run_report(name, "2026-09-01").isEmpty() for name in cli.STORED_REPORTS
    )


def test_relayer_reports_do_not_require_raw_logs(
    spark, make_inputs, warehouse, tmp_path
):
    input_dir = make_inputs(
        raw_logs=[across_deposit(1), across_fill(1, at=day(3))]
    ).folder
    staging_args = [
        "daily",
        "--input",
        input_dir,
        "--output",
        warehouse.root,
        "--stop-after",
        "stage_logs",
    ]
    io_args = ["--input", make_inputs().folder, "--output", warehouse.root]

    def run_report(name: str, now: str):
        path = str(tmp_path / f"{name}-{now}")
        cli.main(
            ["relayer-report", name, *io_args, "--now", now, "--save", path], spark
        )
        return spark.read.parquet(path)

    with pytest.raises(SystemExit, match="holds no staged logs"):
        run_report("shares", "2026-08-20")
    cli.main(staging_args, spark)
    assert values(run_report("deadlines", "2026-08-08"), "relayer") == [(None,)]
    assert values(run_report("deadlines", "2026-08-20"), "relayer") == [
        (address("bot"),)
    ]
    assert values(run_report("shares", "2026-08-20"), "relayer", "share") == [
        (address("bot"), 1)
    ]


def test_report_requires_stored_ledger(spark, warehouse):
    with pytest.raises(SystemExit, match="holds no ledger"):
        cli.main(["report", "status", "--output", warehouse.root], spark)


def test_retraining_adds_version_to_same_model_dir(spark, make_inputs, tmp_path):
    input_dir = make_inputs(feed_deposits=[feed_event("a", day(50))]).folder
    train_args = ["query", "stuck_risk_model", "--input", input_dir]
    model_dir = tmp_path / "models"
    for _ in range(2):
        cli.main([*train_args, "--model-dir", str(model_dir)], spark)
    assert latest_version(spark, str(model_dir)) == str(model_dir / "v2")
    assert (model_dir / "v1/model").is_dir() and (model_dir / "v2/model").is_dir()
    with pytest.raises(SystemExit, match="takes no now"):
        cli.main([*train_args, "--now", "2026-09-01"], spark)
