"""Reconcile carriers' status files with the policy table."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from feedmend.feeds import FEEDS, Feeds
from feedmend.jobs import JOBS
from feedmend.operators.changes import patches_between
from feedmend.plans import outbox
from feedmend.plans.landing import ingest
from feedmend.plans.policy_book import PolicyUpdater
from feedmend.plans.refresh import crm_policies, refresh_policies
from feedmend.plans.update import FeedOutcome, update_feeds
from feedmend.session import build_session
from feedmend.sources.imports import ImportedFiles
from feedmend.sources.landing import import_landing, read_new_files
from feedmend.sources.tables import Tables
from feedmend.storage.files import Folder
from feedmend.storage.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0 on success, 1 if a feed failed."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedmend").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments) or 0


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _import(arguments: argparse.Namespace) -> None:
    tables = Tables(build_session(), arguments.data, arguments.warehouse)
    if arguments.warehouse:
        print(
            f"{ImportedFiles(tables.warehouse).add(_raw_files(tables, arguments))} new files"
        )
    else:
        print(f"{import_landing(tables, arguments.landing)} new files")


def _ingest(arguments: argparse.Namespace) -> int:
    tables = Tables(build_session(), arguments.data, arguments.warehouse)
    return _report_outcomes(
        ingest(
            tables,
            _raw_files(tables, arguments),
            arguments.today,
            _selected_feeds(arguments),
        )
    )


def _update(arguments: argparse.Namespace) -> int:
    tables = Tables(build_session(), arguments.data, arguments.warehouse)
    return _report_outcomes(
        update_feeds(PolicyUpdater(tables, arguments.today), _selected_feeds(arguments))
    )


def _raw_files(tables: Tables, arguments: argparse.Namespace) -> DataFrame:
    if arguments.landing:
        return read_new_files(
            Folder(tables.spark, arguments.landing), ImportedFiles(tables.warehouse)
        )
    return tables.read("landing_files")


def _selected_feeds(arguments: argparse.Namespace) -> Feeds:
    return tuple(
        feed for feed in FEEDS if not arguments.feed or feed.name in arguments.feed
    )


def _report_outcomes(outcomes: list[FeedOutcome]) -> int:
    print(*outcomes, sep="\n")
    return int(any(outcome.error for outcome in outcomes))


def _export(arguments: argparse.Namespace) -> None:
    tables = Tables(build_session(), arguments.data, arguments.warehouse)
    if arguments.everything:
        _write_or_show(
            patches_between(crm_policies(tables), tables.read("policies")), arguments
        )
    else:
        _write_or_show(
            (
                outbox.export_patches(tables.warehouse)
                if arguments.output
                else outbox.read_unsent_patches(tables.warehouse)
            ),
            arguments,
        )


def _refresh(arguments: argparse.Namespace) -> None:
    tables = Tables(build_session(), arguments.data, arguments.warehouse)
    refresh_policies(tables)
    print(f"version {tables.warehouse.version} holds the export")


def _run(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = {
        "warehouse": arguments.warehouse,
        "today": arguments.today,
        "run_id": arguments.run_id,
    }
    if arguments.text is not None:
        options["text"] = arguments.text
    job_kwargs = {
        name: value
        for name, value in options.items()
        if name in inspect.signature(job).parameters
    }
    _write_or_show(job(build_session(), arguments.data, **job_kwargs), arguments)


def _show(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.warehouse, arguments.version)
    if arguments.table:
        _write_or_show(warehouse.read(arguments.table), arguments)
        return
    print(f"version {warehouse.version}: {warehouse.state}")
    for table in warehouse:
        for label, folder in warehouse.parts(table).items():
            print(f"{table}\t{label}\t{folder}")


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    data_opts = argparse.ArgumentParser(add_help=False)
    data_opts.add_argument("--data", required=True, help="folder of the input tables")
    warehouse_opts = argparse.ArgumentParser(add_help=False)
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="folder of the stored results"
    )
    date_opts = argparse.ArgumentParser(add_help=False)
    date_opts.add_argument(
        "--today",
        type=date.fromisoformat,
        default=date.today(),
        help="business date (default: today)",
    )
    feed_opts = argparse.ArgumentParser(add_help=False)
    feed_opts.add_argument(
        "--feed",
        action="append",
        choices=[feed.name for feed in FEEDS],
        help="default: all",
    )
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="without --output, how many rows to print"
    )

    parser = argparse.ArgumentParser(prog="feedmend", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    import_parser = subparsers.add_parser(
        "import", parents=[data_opts], help="add new files from the landing folders"
    )
    import_parser.add_argument(
        "--landing", required=True, help="folder with one subfolder per feed"
    )
    import_parser.add_argument(
        "--warehouse",
        help="archive them here, as ingest does, instead of in the input tables",
    )
    import_parser.set_defaults(command=_import)

    ingest_parser = subparsers.add_parser(
        "ingest",
        parents=[data_opts, warehouse_opts, date_opts, feed_opts],
        help="import and apply raw files",
    )
    ingest_parser.add_argument(
        "--landing",
        help="folder with one subfolder per feed (default: the table landing_files)",
    )
    ingest_parser.set_defaults(command=_ingest)

    update_parser = subparsers.add_parser(
        "update",
        parents=[data_opts, warehouse_opts, date_opts, feed_opts],
        help="apply all waiting files",
    )
    update_parser.set_defaults(command=_update)

    export_parser = subparsers.add_parser(
        "export",
        parents=[data_opts, warehouse_opts, output_opts],
        help="hand over the unsent patches",
    )
    export_parser.description = (
        "With --output, the patches count as sent. Without it, they are only shown."
    )
    export_parser.add_argument(
        "--everything",
        action="store_true",
        help="instead give all differences from the last export",
    )
    export_parser.set_defaults(command=_export)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[data_opts, warehouse_opts],
        help="merge the CRM's newer policy_export",
    )
    refresh_parser.set_defaults(command=_refresh)

    run_parser = subparsers.add_parser(
        "run", parents=[data_opts, date_opts, output_opts], help="run one job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--warehouse", help="folder of the stored results (default: a new one)"
    )
    run_parser.add_argument(
        "--run-id",
        help="name of the run in the change log (default: its date and inputs)",
    )
    run_parser.add_argument("--text", help="what a search looks for")
    run_parser.set_defaults(command=_run)

    show_parser = subparsers.add_parser(
        "show",
        parents=[warehouse_opts, output_opts],
        help="list a warehouse, or read one of its tables",
    )
    show_parser.add_argument("table", nargs="?")
    show_parser.add_argument("--version", type=int, help="default: the newest")
    show_parser.set_defaults(command=_show)
    return parser
