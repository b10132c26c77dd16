"""The command line. ``python -m claimcohorts --help`` lists the commands."""

import argparse
import csv
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimcohorts.config import StudyConfig
from claimcohorts.operators.display import format_measures
from claimcohorts.plans.claim_store import store_bucketed_by_person
from claimcohorts.plans.codelists import CodelistJob
from claimcohorts.plans.extract import WINDOWS, ClaimsExtract, DayWindow
from claimcohorts.plans.job import Run
from claimcohorts.plans.refresh import RefreshedStudy
from claimcohorts.plans.study import (
    JOB_NAMES,
    export_results,
    open_study,
    query_results,
    run_study,
    summarize_tables,
)
from claimcohorts.plans.upserts import EpisodeTable, InfantTable, filter_loaded_since
from claimcohorts.plans.warehouse import (
    Warehouse,
    qualify_table_names,
    run_in_warehouse,
)
from claimcohorts.queries.catalog import all_queries
from claimcohorts.reports.published import REPORTS, publish
from claimcohorts.session import session_builder
from claimcohorts.sources.bundles import FORMAT_OPTIONS
from claimcohorts.sources.catalog import Catalog
from claimcohorts.sources.database import Database
from claimcohorts.sources.scratch import passing_scratch
from claimcohorts.sources.sheets import read_csv_sheets
from claimcohorts.sources.store import Table, find_obsolete_folders
from claimcohorts.sources.tables import STUDY_TABLES, Sources
from claimcohorts.streaming.deliveries import LiveDeliveryEpisodes, LiveDeliveryHits
from claimcohorts.streaming.infants import LiveAnyClaimTiming, LiveCoverageSegments
from claimcohorts.streaming.live import read_landing_streams

MERGED_TABLES = {"episodes": EpisodeTable, "infants": InfantTable}
STREAMING_TABLES = {
    live.name: live
    for live in (
        LiveDeliveryHits,
        LiveDeliveryEpisodes,
        LiveAnyClaimTiming,
        LiveCoverageSegments,
    )
}
PARAMETER_TYPES = {
    "": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "json": json.loads,
}


def study(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the study's tables. Starting it again resumes."""
    results = run_study(
        spark,
        _load_sources(spark, args),
        args.output,
        args.config,
        args.jobs,
        args.run_id,
        args.by_person,
    )
    _print_sorted(summarize_tables(results))


def warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the main study on a warehouse's tables, and store its three results there."""
    results = run_in_warehouse(
        spark, *_load_warehouse(args), args.output_schema, args.config, args.by_person
    )
    _print_sorted(results["vital_comparison"])


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the stored cohorts after a data refresh, and print how each refresh revised the counts."""
    sources = (
        store_bucketed_by_person(_load_sources(spark, args))
        if args.by_person
        else _load_sources(spark, args)
    )
    _print_sorted(
        RefreshedStudy(spark, args.output, args.config).refresh(
            sources, args.number, args.loaded_before
        )
    )


def layout(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the large tables by person inside their folder. All later jobs on that folder use the copies."""
    store_bucketed_by_person(Sources.from_folder(spark, args.source), args.source)


def extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store every claim line and diagnosis around each delivery and birth, tied to its cohort member."""
    windows = {
        cohort: DayWindow(*map(int, days.split(","))) for cohort, days in args.window
    }
    stored = ClaimsExtract(spark, args.output)
    stored.cut(_create_run(spark, args, all_columns=True), windows or WINDOWS)
    print(stored.newest().path)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a report as a bundle of tables, manifest and notes."""
    print(
        publish(args.name, _create_run(spark, args), args.output, args.format)
        .newest()
        .path
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute one table, and print it or store it."""
    rows = all_queries(args.config)[args.name](spark, args.source)
    if args.output:
        Table(spark, f"{args.output}/{args.name}").write(rows)
    else:
        _print_sorted(rows)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over a stored study's tables, and print or store the whole result in the query's own order."""
    statement = args.statement or args.file.read_text(encoding="utf-8")
    if args.store:
        export_results(spark, args.output, statement, args.parameters, args.store)
    else:
        _print_tsv(query_results(spark, args.output, statement, args.parameters))


def obsolete(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the replaced versions of stored tables and reports, which a retention job may delete."""
    for path in find_obsolete_folders(spark, args.output):
        print(path)


def codelists(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the code lists of a workbook whose sheets were saved as CSV."""
    sources = Sources.from_frames(
        spark, code_sheets=read_csv_sheets(spark, dict(args.sheet))
    )
    CodelistJob(sources, output_dir=args.output).run()


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build stored episodes or infant records or, with --since, merge later loads into them."""
    sources = _load_sources(spark, args)
    stored = MERGED_TABLES[args.name](spark, args.output, args.config)
    if args.since:
        stored.merge(sources, filter_loaded_since(sources, args.since))
    else:
        stored.build(sources)


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the files dropped into a landing folder."""
    fixed = _load_sources(spark, args)
    streams = read_landing_streams(
        spark, args.landing, args.files_per_batch, fixed.id_types
    )
    live = STREAMING_TABLES[args.name](streams, fixed, args.output, args.config)
    live.start(args.every).awaitTermination()


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        "claimcohorts", description="Delivery and infant cohorts from claims."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run, names=None, inputs=("folder", "warehouse"), output="required"
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run, set=[], param=[])
        if names:
            sub.add_argument(
                "name",
                choices=sorted(names),
                metavar="name",
                help=", ".join(sorted(names)),
            )
        if inputs:
            where = sub.add_mutually_exclusive_group(required=True)
            pairs(sub, "--set", "a study parameter, such as enrollment_months=6")
        if "folder" in inputs:
            where.add_argument("--source", help="folder of <table>.parquet inputs")
        if "warehouse" in inputs:
            where.add_argument(
                "--schema",
                help="schema of the inputs, in Spark's catalog or in the --database",
            )
            sub.add_argument(
                "--database",
                type=Path,
                help="JSON file with a JDBC url and options such as the user",
            )
            pairs(
                sub,
                "--table",
                "an input and the full name of its table, if that is not <schema>.<input>",
            )
        if len(inputs) > 1:
            sub.add_argument(
                "--text-ids",
                action="store_true",
                help="person and claim ids are not numbers",
            )
        if output:
            sub.add_argument(
                "--output",
                required=output == "required",
                help="folder of stored results",
            )
        return sub

    def pairs(sub: argparse.ArgumentParser, flag: str, meaning: str, **options) -> None:
        sub.add_argument(
            flag,
            type=_pair,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=meaning,
            **options,
        )

    def by_person(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument(
            "--by-person",
            action="store_true",
            help="first store the large tables in buckets by person",
        )
        return sub

    def on_study(sub: argparse.ArgumentParser) -> argparse.ArgumentParser:
        sub.add_argument(
            "--study",
            help="output folder of a study whose cohorts are used instead of building them",
        )
        sub.add_argument("--run-id", help="that study's id, if it was given one")
        return sub

    sub = by_person(command(study))
    sub.add_argument("--jobs", nargs="+", choices=JOB_NAMES, default=JOB_NAMES)
    sub.add_argument(
        "--run-id", help="give a new id to rebuild tables that are already finished"
    )
    by_person(command(warehouse, inputs=["warehouse"], output=None)).add_argument(
        "--output-schema", required=True
    )
    command(layout, inputs=["folder"], output=None)
    pairs(
        on_study(command(extract)),
        "--window",
        "a cohort with its days before and after, as in delivery=270,400",
    )
    sub = by_person(command(refresh))
    sub.add_argument(
        "number", type=int, help="1 for the first refresh; the latest may be repeated"
    )
    sub.add_argument(
        "--loaded-before",
        type=date.fromisoformat,
        help="leave out claims loaded from this day on",
    )
    sub = on_study(command(report, REPORTS))
    sub.add_argument("--format", choices=sorted(FORMAT_OPTIONS), default="parquet")
    command(query, all_queries(), inputs=["folder"], output="optional")
    sub = command(sql, inputs=[])
    text = sub.add_mutually_exclusive_group(required=True)
    text.add_argument("statement", nargs="?")
    text.add_argument("--file", type=Path, help="read the statement from this file")
    pairs(
        sub,
        "--param",
        "the text for a :name in the statement; NAME:int, :float, :date or :json gives another type",
    )
    sub.add_argument(
        "--store",
        metavar="FOLDER",
        help="store the result there, with a row_no, instead of printing it",
    )
    command(obsolete, inputs=[])
    pairs(
        command(codelists, inputs=[]),
        "--sheet",
        "a sheet's name and its CSV file",
        required=True,
    )
    command(merge, MERGED_TABLES).add_argument(
        "--since", type=date.fromisoformat, help="first load date to merge"
    )
    sub = command(follow, STREAMING_TABLES)
    sub.add_argument(
        "--landing",
        required=True,
        help="folder with one subfolder of Parquet files per table",
    )
    sub.add_argument(
        "--every", help="an interval such as '1 hour'; without it, catch up and stop"
    )
    sub.add_argument("--files-per-batch", type=int)

    args = parser.parse_args(argv)
    try:
        args.config, args.parameters = _build_config(dict(args.set)), _parse_parameters(
            dict(args.param)
        )
    except ValueError as error:
        parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimcohorts").setLevel(logging.INFO)
    with passing_scratch():
        args.run(session_builder().getOrCreate(), args)


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_config(settings: dict[str, str]) -> StudyConfig:
    parsers = {
        field.name: date.fromisoformat if field.type is date else int
        for field in fields(StudyConfig)
    }
    if unknown := sorted(set(settings) - set(parsers)):
        raise ValueError(f"unknown parameters {unknown}; choose from {sorted(parsers)}")
    return StudyConfig(
        **{name: parsers[name](value) for name, value in settings.items()}
    )


def _parse_parameters(given: dict[str, str]) -> dict[str, object]:
    typed = [(*name.partition(":")[::2], text) for name, text in given.items()]
    if unknown := sorted({kind for _, kind, _ in typed} - set(PARAMETER_TYPES)):
        raise ValueError(f"unknown types of parameters {unknown}")
    return {name: PARAMETER_TYPES[kind](text) for name, kind, text in typed}


def _create_run(
    spark: SparkSession, args: argparse.Namespace, all_columns: bool = False
) -> Run:
    sources = _load_sources(spark, args, all_columns)
    return (
        open_study(spark, sources, args.study, args.config, args.run_id)
        if args.study
        else Run(sources, args.config)
    )


def _load_sources(
    spark: SparkSession, args: argparse.Namespace, all_columns: bool = False
) -> Sources:
    if args.source:
        sources = Sources.from_folder(spark, args.source)
    else:
        site, names = _load_warehouse(args)
        sources = (
            site.sources(spark, names, all_columns)
            if isinstance(site, Database)
            else site.sources(spark, names)
        )
    return sources.with_text_ids() if args.text_ids else sources


def _load_warehouse(args: argparse.Namespace) -> tuple[Warehouse, dict[str, str]]:
    """The connection is read from a file, so that no password shows in the list of processes."""
    names = qualify_table_names(args.schema, STUDY_TABLES) | dict(args.table)
    if not args.database:
        return Catalog(), names
    return Database.from_settings(json.loads(args.database.read_text())), names


def _print_sorted(rows: DataFrame) -> None:
    _print_tsv(format_measures(rows.orderBy(*range(1, len(rows.columns) + 1))))


def _print_tsv(rows: DataFrame) -> None:
    """All rows, separated by tabs. They are fetched one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(rows.columns)
    writer.writerows(rows.toLocalIterator())
