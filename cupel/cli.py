"""Command-line interface: `python -m cupel COMMAND ...` or `spark-submit cupel/__main__.py ...`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cupel import schemas
from cupel.dates import as_date, today
from cupel.jobs import late_files, load, purge, rebuild, repair, replay, sampling
from cupel.jobs.lake import LAYOUT, Lake
from cupel.jobs.reports import DEFAULT_LABELS, Labels
from cupel.plans.catalog import all_queries
from cupel.sources.dated_table import DatedTable
from cupel.sources.tables import empty_table
from cupel.streaming.load import load_continuously

_LABEL_OPTIONS = ("project", "job", "tower", "team")


def load_date(text: str) -> str:
    """Check that an argument is a valid `yyyyMMdd` date and return it unchanged."""
    as_date(text)
    return text


def _build_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake.under(
        spark,
        options.lake,
        **{component: getattr(options, component) for component in LAYOUT},
    )


def _open_legacy_table(spark: SparkSession, path: str) -> DatedTable:
    legacy = DatedTable(spark, path, schemas.LEGACY)
    if not legacy.stored_dates():
        raise FileNotFoundError(f"No load dates under {path}")
    return legacy


def _load_options(options: argparse.Namespace) -> dict:
    labels = Labels(**{name: getattr(options, name) for name in _LABEL_OPTIONS})
    return {"labels": labels, "transliterate": options.transliterate}


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one date from bronze into silver and quarantine."""
    load.load_day(
        _build_lake(spark, options),
        options.run_date,
        options.env,
        **_load_options(options),
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a range of dates, skipping those that are already done."""
    load_kwargs = _load_options(options) | {"resume": not options.again}
    load.backfill(
        _build_lake(spark, options),
        options.first,
        options.last,
        options.env,
        **load_kwargs,
    )


def _late_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reprocess from the earliest date with late-arriving files and show what changed."""
    changes = late_files.reprocess_late_files(
        _build_lake(spark, options),
        options.first,
        options.last,
        options.env,
        **_load_options(options),
    )
    changes.orderBy("odate").show(changes.count())


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest raw files as they arrive, including those in past date partitions."""
    lake = _build_lake(spark, options)
    raw = lake.bronze.stream(options.files_per_batch)
    load_kwargs = _load_options(options) | {"every": options.every}
    load_continuously(
        raw, lake, options.checkpoint, options.first, **load_kwargs
    ).awaitTermination()


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Repair the silver table in place."""
    lake = _build_lake(spark, options)
    repair.repair_silver(lake.silver, lake.quarantine)


def _replay(spark: SparkSession, options: argparse.Namespace) -> None:
    """Promote quarantined rows to silver if their missing fields can now be filled from history."""
    lake = _build_lake(spark, options)
    outcomes = replay.replay_quarantine(lake.silver, lake.quarantine, options.work)
    outcomes.groupBy("outcome").count().show()


def _migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Migrate a legacy silver table into the lake's silver table."""
    repair.migrate_legacy(
        _open_legacy_table(spark, options.legacy).read(),
        _build_lake(spark, options).silver,
    )


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild each silver row's history from all earlier load dates."""
    legacy = empty_table(spark, schemas.LEGACY)
    if options.legacy:
        legacy = _open_legacy_table(spark, options.legacy).read()
    rebuild.rebuild_history(_build_lake(spark, options).silver, legacy)


def _purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Permanently delete customers with no reviews on or after a cutoff date."""
    lake = _build_lake(spark, options)
    zones = [lake.silver, lake.quarantine]
    if options.legacy:
        zones.append(_open_legacy_table(spark, options.legacy))
    purge.purge_inactive_persons(zones, lake.bronze.read_everything(), options.cut_off)


def _sample(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a sample of customers into a new lake."""
    lake = _build_lake(spark, options)
    target = Lake.under(spark, options.target)
    raw = lake.bronze.read_everything()
    sampling.copy_sample(
        raw, lake.silver.read(), target, options.fraction, options.seed
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query over a directory of table exports."""
    result = all_queries()[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _parser() -> argparse.ArgumentParser:
    lake_parent = argparse.ArgumentParser(add_help=False)
    lake_parent.add_argument(
        "--lake", help="folder of the zones and logs that have none of their own"
    )
    for component, subdir in LAYOUT.items():
        lake_parent.add_argument(
            f"--{component.replace('_', '-')}", help=f"default: LAKE/{subdir}"
        )
    load_parent = argparse.ArgumentParser(add_help=False, parents=[lake_parent])
    load_parent.add_argument(
        "--transliterate", action="store_true", help="spell out other scripts"
    )
    for name in _LABEL_OPTIONS:
        load_parent.add_argument(
            f"--{name}", default=getattr(DEFAULT_LABELS, name), help="report label"
        )
    run_parent = argparse.ArgumentParser(add_help=False, parents=[load_parent])
    run_parent.add_argument("--env", required=True, choices=load.ENVIRONMENTS)
    date_range_parent = argparse.ArgumentParser(add_help=False, parents=[run_parent])
    date_range_parent.add_argument("--first", required=True, type=load_date)
    date_range_parent.add_argument("--last", required=True, type=load_date)

    parser = argparse.ArgumentParser(prog="cupel")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(action=handler)
        return subparser

    daily_parser = add_command("daily", _daily, run_parent)
    daily_parser.add_argument(
        "--run-date", type=load_date, default=today(), help="default: today, UTC"
    )
    backfill_parser = add_command("backfill", _backfill, date_range_parent)
    backfill_parser.add_argument(
        "--again", action="store_true", help="also load the dates that are done"
    )
    add_command("late-files", _late_files, date_range_parent)
    stream_parser = add_command("stream", _stream, load_parent)
    stream_parser.add_argument("--first", required=True, type=load_date)
    stream_parser.add_argument("--checkpoint", required=True)
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; default: stop when caught up"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=10_000)
    add_command("repair", _repair, lake_parent)
    replay_parser = add_command("replay", _replay, lake_parent)
    replay_parser.add_argument(
        "--work", required=True, help="a new folder, or that of a stopped replay"
    )
    add_command("migrate", _migrate, lake_parent).add_argument(
        "--legacy", required=True
    )
    add_command("rebuild", _rebuild, lake_parent).add_argument(
        "--legacy", help="silver of the old layout"
    )
    purge_parser = add_command("purge", _purge, lake_parent)
    purge_parser.add_argument("--cut-off", required=True, type=load_date)
    purge_parser.add_argument(
        "--legacy", help="silver of the old layout, which is purged too"
    )
    sample_parser = add_command("sample", _sample, lake_parent)
    sample_parser.add_argument("--target", required=True)
    sample_parser.add_argument("--fraction", type=float, default=0.1)
    sample_parser.add_argument("--seed", type=int, default=42)
    query_parser = add_command("query", _query)
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {plan.__doc__}" for name, plan in all_queries().items()
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of those below"
    )
    query_parser.add_argument("--tables", required=True)
    query_parser.add_argument(
        "--output", help="a new folder for the result; default: show it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Master, memory and other settings come from Spark's own configuration."""
    parser = _parser()
    options = parser.parse_args(argv)
    if "lake" in options and not (
        options.lake or all(getattr(options, component) for component in LAYOUT)
    ):
        parser.error("give --lake, or a folder for each zone and log")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"cupel {options.command}").getOrCreate()
    options.action(spark, options)
