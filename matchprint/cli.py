"""The command line: the two standard reports, and any job by name."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from matchprint.functions.winnowing import Winnowing
from matchprint.operators.copies.reports import get_top_pairs_in_tree, build_copy_report
from matchprint.operators.matches.reports import build_match_reports
from matchprint.operators.matches.upload_reports import build_reports_by_folder
from matchprint.plans.catalog import discover_jobs
from matchprint.session import build_session


def _write_or_show(
    df: DataFrame, name: str, output_dir: str | None, shown: int = 20
) -> None:
    if output_dir:
        df.write.parquet(f"{output_dir}/{name}")
    else:
        print(name)
        df.show(shown, truncate=60)


def _run_matches_command(arguments: argparse.Namespace) -> None:
    head_to_head, win_streaks = build_match_reports(
        build_session(), arguments.folder, arguments.infer_types
    )
    _write_or_show(head_to_head, "head_to_head_report", arguments.output, shown=50)
    _write_or_show(win_streaks, "win_streak_report", arguments.output, shown=40)


def _run_copies_command(arguments: argparse.Namespace) -> None:
    winnowing = Winnowing(arguments.k, arguments.w, arguments.hash_bits)
    if arguments.top:
        report = get_top_pairs_in_tree(
            build_session(), arguments.root, arguments.top, winnowing
        )
    else:
        report = build_copy_report(build_session(), arguments.root, winnowing)
    _write_or_show(report, "copy_report", arguments.output)


def _run_job_command(arguments: argparse.Namespace) -> None:
    spark = build_session()
    job = discover_jobs()[arguments.job]
    options = {"work_dir": arguments.work_dir} if arguments.work_dir else {}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        raise SystemExit(f"{arguments.job} stores nothing, so it takes no --work-dir")
    _write_or_show(
        job(spark, arguments.data_dir, **options), arguments.job, arguments.output
    )
    if spark.catalog.tableExists(summary_table := f"{arguments.job}_summary"):
        _write_or_show(spark.table(summary_table), summary_table, arguments.output)


def _run_uploads_command(arguments: argparse.Namespace) -> None:
    _write_or_show(
        build_reports_by_folder(build_session(), arguments.root),
        "upload_reports",
        arguments.output,
    )


def _run_list_command(arguments: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="matchprint", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    matches_parser = subparsers.add_parser(
        "matches", help="head-to-head and win streak reports"
    )
    matches_parser.add_argument(
        "folder", help="holds match.csv, player.csv and player_result.csv"
    )
    matches_parser.add_argument(
        "--infer-types", action="store_true", help="take the types from the values"
    )
    matches_parser.set_defaults(command=_run_matches_command)

    uploads_parser = subparsers.add_parser(
        "uploads", help="both match reports for each folder of raw CSV files"
    )
    uploads_parser.add_argument("root")
    uploads_parser.set_defaults(command=_run_uploads_command)

    copies_parser = subparsers.add_parser(
        "copies", help="compare the files within each folder of a tree"
    )
    copies_parser.add_argument("root")
    copies_parser.add_argument(
        "--top", type=int, help="keep only this many pairs per folder"
    )
    copies_parser.add_argument(
        "-k", type=int, default=Winnowing.k, help="characters per gram"
    )
    copies_parser.add_argument(
        "-w", type=int, default=Winnowing.w, help="grams per window"
    )
    copies_parser.add_argument(
        "--hash-bits", type=int, default=Winnowing.hash_bits, choices=(32, 64)
    )
    copies_parser.set_defaults(command=_run_copies_command)

    run_parser = subparsers.add_parser(
        "run", help="run a job on a folder of Parquet tables"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--work-dir", help="keep the job's stored tables here, and continue from them"
    )
    run_parser.set_defaults(command=_run_job_command)

    for subparser in (matches_parser, uploads_parser, copies_parser, run_parser):
        subparser.add_argument(
            "--output", help="write whole results as new Parquet tables in here"
        )
    subparsers.add_parser("list", help="list the jobs").set_defaults(
        command=_run_list_command
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)
