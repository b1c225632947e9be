"""Build and query a database of dams, rivers and basins."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from weirworks.jobs import discover_jobs, render_catalogue
from weirworks.plans.ingest.database import count_non_null_cells, load_csv_exports
from weirworks.plans.ingest.manifest import load_manifest
from weirworks.plans.ingest.refresh import (
    ingest,
    build_ingest_report,
    read_staged_tables,
)
from weirworks.plans.ingest.verification import run_spot_checks, verify_database
from weirworks.session import start_session
from weirworks.sources.catalog import Database

# For jobs that continue after an error, the SQL predicate matching the result rows that report a failure.
FAILED_ROW_FILTERS = {"overnight_ingest": "row_count IS NULL"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("weirworks").setLevel(logging.INFO)
    return options.command(options) or 0


def _run_job(options: Namespace) -> int:
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(options.job)
    }
    result_df = options.job(start_session(), **job_kwargs)
    _save_or_show(result_df, options)
    failure_filter = FAILED_ROW_FILTERS.get(options.job.__name__)
    return int(
        failure_filter is not None and not result_df.filter(failure_filter).isEmpty()
    )


def _ingest(options: Namespace) -> int:
    spark = start_session()
    database = Database.open(spark, options.location, options.database)
    results = ingest(
        load_manifest(spark, options.manifest),
        options.staging,
        database,
        options.resume,
    )
    build_ingest_report(results, database).show(len(results), truncate=100)
    return int(any(result.error for result in results))


def _load_csv(options: Namespace) -> None:
    database = Database.open(start_session(), options.location, options.database)
    load_csv_exports(options.folder, database)
    _show_reports(
        {
            "tables": count_non_null_cells(database),
            **run_spot_checks(database.spark, database.tables()),
        }
    )


def _verify(options: Namespace) -> None:
    _show_reports(
        verify_database(start_session(), options.database, options.country, options.k)
    )


def _show_reports(reports: Mapping[str, DataFrame]) -> None:
    for title, report_df in reports.items():
        print(title)
        report_df.show(100, truncate=False)


def _query(options: Namespace) -> None:
    spark = start_session()
    for name, df in read_staged_tables(spark, options.staging).items():
        df.createOrReplaceTempView(name)
    _save_or_show(spark.sql(options.statement), options)


def _save_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=60)


def _build_parser() -> ArgumentParser:
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new Parquet folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="rows to print if the result is not saved"
    )
    db_parser = ArgumentParser(add_help=False)
    db_parser.add_argument(
        "--database", required=True, help="the catalog database to load into"
    )
    db_parser.add_argument(
        "--location",
        help="where to create the database if it is new; by default in the warehouse",
    )

    parser = ArgumentParser("weirworks", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", lambda _: print(render_catalogue()), "list the jobs by topic")

    jobs = add_command("run", _run_job, "run a job on the raw tables").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in discover_jobs().items():
        _add_job_options(
            jobs.add_parser(
                name, description=inspect.getdoc(job), parents=[output_parser]
            ),
            job,
        )

    ingest_parser = add_command(
        "ingest",
        _ingest,
        "refresh the tables of a manifest; status 1 if any fails",
        db_parser,
    )
    ingest_parser.add_argument("manifest", help="a JSON list of datasets")
    ingest_parser.add_argument(
        "--staging", required=True, help="the folder for cleaned files and progress"
    )
    ingest_parser.add_argument(
        "--resume",
        action="store_true",
        help="finish the last refresh instead of starting anew",
    )

    load_parser = add_command(
        "load-csv",
        _load_csv,
        "create the five tables from CSV exports and check them",
        db_parser,
    )
    load_parser.add_argument("folder", help="the output folder of wrangle_to_csv")

    verify_parser = add_command(
        "verify",
        _verify,
        "check an existing database and ask it the main question; writes nothing",
    )
    verify_parser.add_argument(
        "database",
        help="its staging folder, as a path with a slash, or its name in the catalog",
    )
    verify_parser.add_argument("--country", default="Turkey")
    verify_parser.add_argument(
        "--k", type=int, default=5, help="the number of dams to list for that country"
    )

    sql_parser = add_command(
        "sql",
        _query,
        "query the staged tables, which needs no metastore",
        output_parser,
    )
    sql_parser.add_argument("statement", help="a statement in Spark SQL")
    sql_parser.add_argument(
        "--staging", required=True, help="the staging folder of an ingest"
    )
    return parser


def _add_job_options(parser: ArgumentParser, job: Callable) -> None:
    """Add a command-line option for each job parameter. Numbers and lists are parsed as JSON."""
    parser.set_defaults(job=job)
    for parameter in _get_job_parameters(job):
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(option, required=True)
        else:
            parse_value = str if isinstance(default, str | None) else json.loads
            parser.add_argument(
                option,
                type=parse_value,
                default=default,
                help=f"default: {json.dumps(default)}",
            )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]
