"""Clean, publish and analyse drinking-water contaminant readings."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from aquatally.jobs.publish import (
    INPUT_FILES,
    OutputPublisher,
    export_inputs,
    load_readings,
    publish,
)
from aquatally.operators.exclusions import ExclusionRules
from aquatally.plans.catalog import QUERIES
from aquatally.plans.inputs import Inputs
from aquatally.session import build_session
from aquatally.sources.outputs import write_table
from aquatally.streaming.alerts import DetectionsDespiteTreatmentJob, ExceedanceAlertJob
from aquatally.streaming.intake import DistinctReadingsJob, LabFileIntakeJob
from aquatally.streaming.job import StreamingJob, await_queries
from aquatally.streaming.sources import read_lab_csv_stream, read_stream
from aquatally.streaming.totals import (
    AreaExposureJob,
    MonthlyDetectionsJob,
    SampleSummaryJob,
)
from aquatally.vocabulary import FULL_PANEL_SIZE, RARE_CONTAMINANTS

STREAMING_JOBS = (
    "lab-files",
    "distinct",
    "summary",
    "exposure",
    "monthly",
    "alerts",
    "treated",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command line by default) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        raise SystemExit(f"error: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aquatally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    publish_cmd = add_command("publish", _run_publish, "input_dir", "output_dir")
    for name, spec in INPUT_FILES.items():
        flag = f"--{name.replace('_', '-')}"
        publish_cmd.add_argument(
            flag, metavar="FILE", help=f"file name, if not {spec.file_name}"
        )
    publish_cmd.add_argument(
        "--encoding", default="UTF-8", help="encoding of the input files"
    )
    publish_cmd.add_argument(
        "--complete-panels",
        type=int,
        nargs="?",
        const=FULL_PANEL_SIZE,
        metavar="N",
        help=f"keep only systems tested for exactly N contaminants ({FULL_PANEL_SIZE} if omitted)",
    )
    publish_cmd.add_argument(
        "--min-detections",
        type=int,
        metavar="N",
        help="drop contaminants with fewer than N detections instead of the fixed list",
    )
    publish_cmd.add_argument(
        "--drop-unresolved-states",
        action="store_true",
        help="drop rows without a known state",
    )

    preview_cmd = add_command("preview", _run_preview, "output_dir")
    preview_cmd.add_argument(
        "--rows", type=int, default=50, help="how many rows to print"
    )
    for command in (publish_cmd, preview_cmd):
        command.add_argument(
            "--title-case",
            action="store_true",
            help="the files' headers read MeanConcentration",
        )

    load_cmd = add_command("load", _run_load, "readings_file", "table_dir")
    load_cmd.add_argument("--encoding", default="UTF-8", help="encoding of the file")

    add_command("export", _run_export, "data_dir", "input_dir")
    add_command("list", _list_queries)

    query_cmd = add_command("query", _run_query)
    query_cmd.add_argument(
        "name", choices=QUERIES, metavar="name", help="as shown by the command list"
    )
    query_cmd.add_argument("data_dir")
    query_cmd.add_argument(
        "--output", help="folder for the result and for any tables that it stores"
    )
    query_cmd.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    follow_cmd = add_command("follow", _run_streaming_job)
    follow_cmd.add_argument("job", choices=STREAMING_JOBS)
    follow_cmd.add_argument(
        "landing_dir", help="has subfolders readings, survey_answers or lab_files"
    )
    follow_cmd.add_argument("output_dir")
    follow_cmd.add_argument(
        "--data-dir", help="folder of the static tables, for exposure and alerts"
    )
    follow_cmd.add_argument(
        "--every", help='keep running with this trigger, such as "1 minute"'
    )
    follow_cmd.add_argument(
        "--max-disorder-days",
        type=lambda days: timedelta(days=float(days)),
        help="for treated: drop old state, and set aside rows that are further out of order",
    )
    return parser


def _run_publish(options: argparse.Namespace) -> None:
    """Clean four delimited files and publish the system table and the area table as CSV."""
    rules = ExclusionRules(
        excluded_contaminants=(
            RARE_CONTAMINANTS if options.min_detections is None else ()
        ),
        min_detections=options.min_detections,
        panel_size=options.complete_panels,
        drop_unresolved_states=options.drop_unresolved_states,
    )
    file_names = {name: getattr(options, name) for name in INPUT_FILES}
    publisher = OutputPublisher(build_session(), options.output_dir, options.title_case)
    reports = publish(options.input_dir, publisher, rules, file_names, options.encoding)
    for name, report in reports.items():
        print(name)
        report.show(100, truncate=False)


def _run_preview(options: argparse.Namespace) -> None:
    """Print the first rows of a published area table."""
    publisher = OutputPublisher(build_session(), options.output_dir, options.title_case)
    publisher.preview(options.rows).show(options.rows, truncate=False)


def _run_load(options: argparse.Namespace) -> None:
    """Load a CSV file of readings into a typed Parquet table, preserving row order."""
    load_readings(
        build_session(), options.readings_file, options.table_dir, options.encoding
    )


def _run_export(options: argparse.Namespace) -> None:
    """Export the Parquet tables in a data directory as delimited input files for publish."""
    export_inputs(build_session(), options.data_dir, options.input_dir)


def _list_queries(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a built-in query against the Parquet tables in a data directory."""
    query = QUERIES[options.name]
    accepts_output = "output" in inspect.signature(query).parameters
    output_kwargs = {"output": options.output} if accepts_output else {}
    result = query(build_session(), options.data_dir, **output_kwargs)
    if options.output:
        result = write_table(result, f"{options.output}/{options.name}.parquet")
    result.show(options.rows, truncate=False)


def _run_streaming_job(options: argparse.Namespace) -> None:
    """Run a streaming job over the files that have landed since it last ran."""
    job = _build_streaming_job(build_session(), options)
    if options.every:
        await_queries(job.start(processingTime=options.every))
    else:
        job.catch_up().show(truncate=False)


def _build_streaming_job(
    spark: SparkSession, options: argparse.Namespace
) -> StreamingJob:
    def read_source(name: str) -> DataFrame:
        return read_stream(spark, f"{options.landing_dir}/{name}", name)

    if options.job in ("exposure", "alerts") and not options.data_dir:
        raise ValueError(f"The job {options.job} needs --data-dir.")
    static = Inputs(spark, options.data_dir)
    job_dir = f"{options.output_dir}/{options.job}"
    match options.job:
        case "lab-files":
            lab_stream = read_lab_csv_stream(spark, f"{options.landing_dir}/lab_files")
            return LabFileIntakeJob(lab_stream, job_dir)
        case "distinct":
            return DistinctReadingsJob(read_source("readings"), job_dir)
        case "summary":
            return SampleSummaryJob(read_source("readings"), job_dir)
        case "exposure":
            return AreaExposureJob(
                read_source("readings"), static.prefixes, static.populations, job_dir
            )
        case "monthly":
            return MonthlyDetectionsJob(read_source("readings"), job_dir)
        case "alerts":
            return ExceedanceAlertJob(
                read_source("readings"), static.contaminants, job_dir
            )
        case _:
            readings = read_source("readings")
            answers = read_source("survey_answers")
            max_disorder = options.max_disorder_days
            return DetectionsDespiteTreatmentJob(
                readings, answers, job_dir, max_disorder
            )
