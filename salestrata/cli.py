"""The command line: `python -m salestrata --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from salestrata import schemas
from salestrata.layers import amendments, bronze, nightly
from salestrata.plans.catalog import discover_plans
from salestrata.session import build_session
from salestrata.sources.dropped_files import read_drop_folder
from salestrata.sources.inputs import read_with_schema_check
from salestrata.sources.tables import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("salestrata").setLevel(logging.INFO)
    options = vars(_build_parser().parse_args(argv))
    if "warehouse" in options:
        location = options["warehouse"]
        database = options.pop("database")
        options["warehouse"] = Warehouse(build_session(), location, database=database)
    options.pop("command")(**options)


def refresh(
    warehouse: Warehouse,
    delivery: str | None,
    updates: str,
    load_time: datetime,
    incremental: bool,
    silver_period: str,
) -> None:
    """Land a delivery and bring silver and the star schema up to date."""
    feed = read_with_schema_check(
        warehouse.spark, updates, schemas.CUSTOMER_UPDATES_SCHEMA
    )
    rows = (
        read_with_schema_check(warehouse.spark, delivery, schemas.DELIVERY_SCHEMA)
        if delivery
        else None
    )
    if incremental:
        nightly.run_incremental_refresh(warehouse, rows, feed, load_time)
    elif rows is None:
        raise SystemExit("a full refresh needs --delivery")
    else:
        nightly.run_full_refresh(warehouse, rows, feed, load_time, silver_period)


def land_files(warehouse: Warehouse, folder: str, load_time: datetime) -> None:
    """Land the CSV and JSON-lines files of a drop folder, setting aside what doesn't fit."""
    lines = bronze.ingest_files(
        warehouse, read_drop_folder(warehouse.spark, folder), load_time
    )
    lines.groupBy("status").count().show()


def correct(warehouse: Warehouse, resends: str) -> None:
    """Apply amended resends to silver and restate the fact."""
    rows = read_with_schema_check(warehouse.spark, resends, schemas.DELIVERY_SCHEMA)
    print(
        f"{amendments.apply_corrections(warehouse, rows).entering.count()} sales corrected"
    )


def withdraw(warehouse: Warehouse, start: datetime, end: datetime) -> None:
    """Take faulty loads out of silver and the fact, and keep them out of later refreshes."""
    changes = amendments.withdraw_loads(warehouse, start, end)
    print(
        f"{changes.leaving.count()} sales removed, {changes.entering.count()} restored"
    )


def compact(warehouse: Warehouse, min_new_files: int) -> None:
    """Compact what is due in silver and the fact, and list the folders no longer in use."""
    nightly.compact_tables(warehouse, min_new_files)
    for name in nightly.TABLES:
        for folder in warehouse.table(name).superseded_folders():
            print(folder)


def totals(warehouse: Warehouse) -> None:
    """Measure the five tables. This reads all of them."""
    nightly.compute_table_totals(warehouse).show(truncate=False)


def plans() -> None:
    """List the plans that `run` offers."""
    for name, plan in discover_plans().items():
        print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")


def run(plan: str, data_dir: str, output: str | None) -> None:
    """Run one plan over a folder of input tables."""
    result = discover_plans()[plan](build_session(), data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salestrata")
    commands = parser.add_subparsers(required=True)

    def add(command) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        added = commands.add_parser(name, help=purpose, description=purpose)
        added.set_defaults(command=command)
        return added

    def add_job(command) -> argparse.ArgumentParser:
        added = add(command)
        added.add_argument("warehouse", help="the folder that holds the tables")
        added.add_argument(
            "--database", default="default", help="their place in the catalog"
        )
        return added

    jobs = map(add_job, (refresh, land_files, correct, withdraw, compact, totals))
    refreshing, landing, correcting, withdrawing, compacting, _ = jobs
    for each in (refreshing, landing):
        each.add_argument(
            "--load-time",
            required=True,
            type=datetime.fromisoformat,
            help="identifies the load; give the same time again to resume after a stop",
        )
    refreshing.add_argument("--delivery", help="Parquet files of raw transactions")
    refreshing.add_argument(
        "--updates", required=True, help="Parquet files of customer updates"
    )
    refreshing.add_argument(
        "--incremental", action="store_true", help="merge instead of rebuild"
    )
    refreshing.add_argument(
        "--silver-period",
        choices=["day", "month"],
        default="month",
        help="how a full refresh partitions silver; a correction rewrites whole periods",
    )
    landing.add_argument("folder", help="the drop folder")
    correcting.add_argument("resends", help="Parquet files of amended transactions")
    withdrawing.add_argument(
        "start", type=datetime.fromisoformat, help="first load time, included"
    )
    withdrawing.add_argument(
        "end", type=datetime.fromisoformat, help="last load time, excluded"
    )
    compacting.add_argument(
        "--min-new-files", type=int, default=1, help="when a date is due"
    )

    add(plans)
    running = add(run)
    running.add_argument("plan", choices=discover_plans(), metavar="plan")
    running.add_argument("data_dir", help="the folder of <table>.parquet inputs")
    running.add_argument(
        "--output", help="a new folder for the result; else a few rows are shown"
    )
    return parser
