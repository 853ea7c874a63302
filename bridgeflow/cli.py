"""The command line: one subcommand per job, for a scheduler or `spark-submit` to call."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from bridgeflow import catalog
from bridgeflow.bridges import BRIDGES, across
from bridgeflow.bridges.decoding import decode
from bridgeflow.functions.chains import UNKNOWN_CHAIN
from bridgeflow.ledger.tokens import MANUAL_ORIGIN
from bridgeflow.operators.assertions import raise_on_failures
from bridgeflow.plans import deliveries, feeds, layers, maintenance
from bridgeflow.plans.daily import DailyRun
from bridgeflow.plans.layers import Refresh
from bridgeflow.plans.warehouse import Warehouse
from bridgeflow.reports import relayers, settlement, volume
from bridgeflow.reports.periods import period_report
from bridgeflow.session import build_session
from bridgeflow.settings import START_DATE, STUCK_THRESHOLD
from bridgeflow.sources.inputs import Inputs
from bridgeflow.sources.per_chain import ChainSource, read_chains
from bridgeflow.sources.scratch import materialize
from bridgeflow.sources.token_csv import read_token_csv, write_token_csv
from bridgeflow.streaming.aggregates import HourlyVolume, TokenDiscovery, WalletSessions
from bridgeflow.streaming.feeds import LiveFeedFlows, StuckAlerts
from bridgeflow.streaming.logs import LiveLedger, LiveStaging

STREAMING_JOBS = {
    "staging": LiveStaging,
    "ledger": LiveLedger,
    "feed-flows": LiveFeedFlows,
    "stuck-alerts": StuckAlerts,
    "hourly-volume": HourlyVolume,
    "wallet-sessions": WalletSessions,
    "token-discovery": TokenDiscovery,
}
BRIDGES_BY_SLUG = {bridge.slug: bridge for bridge in BRIDGES}


def moment(text: str) -> datetime:
    """An ISO date or time; without a zone it is UTC."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def days(text: str) -> timedelta:
    return timedelta(days=float(text))


STORED_REPORTS = ("period", "volume", "latency", "status", "survival")
QUERY_OPTIONS = {"now": moment, "start_date": moment, "model_dir": str, "origin": str}


def daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring every layer up to date, from raw logs to the tested enriched ledger."""
    run = DailyRun(
        *_tables(spark, args),
        args.now,
        refresh=args.refresh,
        retry_delay=timedelta(seconds=args.retry_delay),
    )
    run.run(stop_after=args.stop_after, resume=not args.start_over)


def flows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring one bridge's flow table up to date from the stored staged logs."""
    chosen = [BRIDGES_BY_SLUG[args.bridge]]
    layers.FlowUpdate(
        *_tables(spark, args), args.now, chosen, ledger=False, refresh=args.refresh
    ).run()


def take_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the exact ledger current from the raw rows delivered since the last run."""
    deliveries.ingest_deliveries(*_tables(spark, args), args.now)


def register_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the flows of the feed bridges to the stored ledger and enrich them."""
    maintenance.register_feed_bridges(*_tables(spark, args))


def check_keys(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail if a stored table holds one of its merge keys twice."""
    raise_on_failures(maintenance.check_keys(Warehouse(spark, args.output)))


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extend the staged logs and the ledger back to an earlier start date."""
    effects = maintenance.backfill(
        *_tables(spark, args), args.previous_start, UNKNOWN_CHAIN
    )
    effects.groupBy("backfill_effect").count().show()


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Do every daily run of the feed ledger that is still missing up to now."""
    ages = range((args.now - args.first_run).days + 1)
    feeds.catch_up(
        *_tables(spark, args), [args.first_run + timedelta(age) for age in ages]
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the files that arrive in a landing folder."""
    job = STREAMING_JOBS[args.job](
        *_tables(spark, args), state_partitions=args.state_partitions
    )
    job.start(args.landing, args.interval, args.max_files).awaitTermination()


def stuck(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the dead-letter table of long-pending transfers."""
    warehouse = Warehouse(spark, args.output)
    ledger = warehouse.ledger.read()
    maintenance.refresh_stuck_flows(warehouse, ledger, args.now, args.days)


def load_tokens(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the stored token dimension with a CSV file."""
    maintenance.load_tokens(Warehouse(spark, args.output), args.csv)


def export_tokens(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the hand-kept rows of the stored token dimension as CSV, to be edited."""
    dimension = Warehouse(spark, args.output).tokens.read()
    write_token_csv(dimension.filter(f"origin = {MANUAL_ORIGIN}"), args.csv)


def restate_tokens(spark: SparkSession, args: argparse.Namespace) -> None:
    """Correct enriched rows of any age from the stored token dimension."""
    maintenance.restate_tokens(Warehouse(spark, args.output)).groupBy(
        "changed_side"
    ).count().show()


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report on the deposits from the start date until now, from the stored tables alone."""
    warehouse = Warehouse(spark, args.output)
    period = (args.start_date, args.now)
    if not warehouse.ledger.exists():
        raise SystemExit(f"{args.output} holds no ledger")
    reports = {
        "period": lambda: period_report(spark, args.output, *period),
        "volume": lambda: volume.route_volumes(warehouse.enriched.read(*period)),
        "latency": lambda: settlement.latency_summary(warehouse.ledger.read(*period)),
        "status": lambda: settlement.status_shares(warehouse.ledger.read(*period)),
        "survival": lambda: settlement.survival_curve(
            warehouse.ledger.read(*period), args.now
        ),
    }
    _save_or_show(reports[args.name](), args)


def relayer_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report on the Across relayers from the start date until now, from the stored staged logs."""
    inputs, warehouse = _tables(spark, args)
    if not warehouse.staged_logs.exists():
        raise SystemExit(f"{args.output} holds no staged logs")
    staged = warehouse.staged_logs.read(args.start_date, args.now)
    fills = decode(inputs, staged, across.FILLS)
    if args.name == "shares":
        _save_or_show(relayers.market_shares(fills), args)
    else:
        deposits = decode(inputs, staged, across.DEPOSITS)
        _save_or_show(relayers.deadline_outcomes(deposits, fills, args.now), args)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on the input tables."""
    chosen = catalog.queries()[args.name]
    options = {
        name: value
        for name in QUERY_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unused := options.keys() - inspect.signature(chosen).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unused))}")
    _save_or_show(chosen(spark, args.input, **options), args)


def _save_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=24)


def _tables(spark: SparkSession, args: argparse.Namespace) -> tuple[Inputs, Warehouse]:
    tables = {}
    if args.chain:
        tables |= read_chains(spark, [ChainSource(*source) for source in args.chain])
    if args.tokens_csv:
        tables["dim_tokens"] = materialize(read_token_csv(spark, args.tokens_csv))
    return Inputs(spark, args.input, args.start_date, **tables), Warehouse(
        spark, args.output
    )


def build_parser() -> argparse.ArgumentParser:
    reads, history, writes, clock, depth, shows = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    reads.add_argument("--input", required=True, help="folder of the input tables")
    reads.add_argument(
        "--tokens-csv", help="the hand-kept token list, in place of dim_tokens"
    )
    reads.add_argument(
        "--chain",
        nargs=3,
        action="append",
        metavar=("NAME", "LOGS", "TRANSACTIONS"),
        help="one chain's own raw tables, in place of the combined ones; repeat for each chain",
    )
    history.add_argument("--start-date", type=moment, default=START_DATE)
    writes.add_argument("--output", required=True, help="folder of the stored tables")
    clock.add_argument("--now", type=moment, default=datetime.now(UTC))
    shows.add_argument(
        "--save", metavar="FOLDER", help="write Parquet instead of showing rows"
    )
    for flag, refresh, meaning in (
        ("--full-refresh", Refresh.FULL, "rebuild instead of merging"),
        (
            "--rematch",
            Refresh.REMATCH,
            "correct flows of any age, as needed for a new chain",
        ),
    ):
        depth.add_argument(
            flag, dest="refresh", action="store_const", const=refresh, help=meaning
        )
    depth.set_defaults(refresh=Refresh.INCREMENTAL)

    parser = argparse.ArgumentParser(prog="bridgeflow", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(
            name, parents=list(parents), help=inspect.getdoc(job)
        )
        command.set_defaults(run=job)
        return command

    command = add(daily, reads, history, writes, clock, depth)
    command.add_argument(
        "--start-over", action="store_true", help="repeat finished stages"
    )
    command.add_argument("--stop-after", metavar="STAGE")
    command.add_argument("--retry-delay", type=float, default=300, metavar="SECONDS")

    command = add(flows, reads, history, writes, clock, depth)
    command.add_argument("bridge", choices=BRIDGES_BY_SLUG)

    command = add(stream, reads, history, writes)
    command.add_argument("job", choices=STREAMING_JOBS)
    command.add_argument(
        "--landing", required=True, help="folder with one subfolder per stream"
    )
    command.add_argument(
        "--interval", help="such as '1 minute'; without it, end when caught up"
    )
    command.add_argument("--max-files", type=int, help="files per stream and batch")
    command.add_argument(
        "--state-partitions", type=int, help="fixed by the first start"
    )

    command = add(query, shows)
    command.add_argument("name", choices=catalog.queries(), metavar="NAME")
    command.add_argument("--input", required=True, help="folder of the input tables")
    for name, kind in QUERY_OPTIONS.items():
        command.add_argument(
            f"--{name.replace('_', '-')}", type=kind, help="if the query takes it"
        )

    add(report, history, writes, clock, shows).add_argument(
        "name", choices=STORED_REPORTS
    )

    command = add(relayer_report, reads, history, writes, clock, shows)
    command.add_argument("name", choices=("deadlines", "shares"))

    command = add(backfill, reads, history, writes)
    command.add_argument("--previous-start", type=moment, required=True)

    command = add(catch_up, reads, history, writes, clock)
    command.add_argument("--first-run", type=moment, required=True)

    add(take_deliveries, reads, history, writes, clock)
    add(register_feeds, reads, history, writes)
    add(check_keys, writes)
    add(stuck, writes, clock).add_argument("--days", type=days, default=STUCK_THRESHOLD)
    add(load_tokens, writes).add_argument("csv")
    add(export_tokens, writes).add_argument("csv")
    add(restate_tokens, writes)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("bridgeflow").setLevel(logging.INFO)
    args.run(spark or build_session(), args)
