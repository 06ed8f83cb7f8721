"""CLI entry point: `tickladder JOB --settings FILE` or `tickladder report NAME --data FOLDER`."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tickladder.commands import COMMANDS, Run
from tickladder.plans.catalog import PLANS
from tickladder.session import build_session
from tickladder.settings import Settings, SettingsError
from tickladder.streaming.progress import logged_progress


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickladder").setLevel(logging.INFO)
    try:
        settings = Settings.load(args.settings, args.overrides)
        spark = build_session(f"tickladder-{args.command}", settings.get("spark"))
        run = Run(args.command, spark, settings)
        is_stream = args.command.startswith("stream-")
        with logged_progress(
            spark, f"{run.stream.checkpoint}-late-drops" if is_stream else None
        ):
            if args.command == "report":
                _run_report(spark, args.name, args.data, args.output)
            else:
                COMMANDS[args.command](run)
    except SettingsError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _run_report(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None
) -> None:
    result = PLANS[name](spark, data_dir)
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--settings", metavar="FILE", help="a TOML file of settings"
    )
    common_parser.add_argument(
        "--set",
        dest="overrides",
        metavar="NAME=VALUE",
        action="append",
        default=[],
        help="add or replace one setting, such as stream.backlog=true",
    )
    parser = argparse.ArgumentParser(
        "tickladder", description="Statistics over price ticks."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in COMMANDS.items():
        summary = _get_doc_summary(command)
        subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=summary
        )

    report_parser = subparsers.add_parser(
        "report",
        parents=[common_parser],
        help="Run one of the plans over a folder of tables.",
        epilog="plans:\n"
        + "\n".join(f"  {n:27} {_get_doc_summary(plan)}" for n, plan in PLANS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    report_parser.add_argument("name", metavar="PLAN", choices=PLANS)
    report_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    report_parser.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    return parser


def _get_doc_summary(function: Callable) -> str:
    return (function.__doc__ or "").partition("\n")[0]
