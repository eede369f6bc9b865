"""Command-line interface for the text-file jobs: `python -m farpoint --help`."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from farpoint.defaults import (
    FIRST_RANK,
    LAST_RANK,
    SAMPLES_PER_CLUSTER,
    SMALL_CLUSTER_DIVISOR,
)
from farpoint.jobs import text_files
from farpoint.operators.kmeans import METHODS
from farpoint.operators.statistics import filter_outliers
from farpoint.session import create_session_builder
from farpoint.sources.text import write_report

_SETTINGS = (
    "k",
    "factor",
    "seed",
    "method",
    "divisor",
    "per_cluster",
    "first_rank",
    "last_rank",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its output path."""
    args = _build_parser().parse_args(argv)
    print(args.run(create_session_builder().getOrCreate(), args))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "farpoint", description="Find outliers among x,y points."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    detect_parser = _add_command(subparsers, "detect", _detect)
    detect_parser.add_argument("report", help="the folder for the report")
    detect_parser.add_argument(
        "--detector", choices=text_files.DETECTORS, default="centroid"
    )
    _add_detector_arguments(detect_parser)
    for option, help_text in {
        "--divisor": f"micro-clusters are this many times too small; default: {SMALL_CLUSTER_DIVISOR}",
        "--per-cluster": f"sample-knn: points sampled per cluster; default: {SAMPLES_PER_CLUSTER}",
        "--first-rank": f"sample-knn: the first neighbour in the score; default: {FIRST_RANK}",
        "--last-rank": f"sample-knn: the last neighbour in the score; default: {LAST_RANK}",
    }.items():
        detect_parser.add_argument(option, type=int, help=help_text)

    calibrate_parser = _add_command(subparsers, "calibrate", _calibrate)
    calibrate_parser.add_argument("model", help="the folder for the detector")
    _add_detector_arguments(calibrate_parser)

    score_parser = _add_command(subparsers, "score", _score)
    score_parser.add_argument("model", help="the folder of a saved detector")
    score_parser.add_argument("report", help="the folder for the report")

    ingest_parser = _add_command(subparsers, "ingest", _ingest)
    ingest_parser.add_argument("table", help="the folder for the points")
    ingest_parser.add_argument("quarantine", help="the folder for the rejected lines")
    return parser


def _add_command(
    subparsers, name: str, handler: Callable[..., str]
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.add_argument(
        "input", help="a text file, folder or glob with one x,y point per line"
    )
    parser.set_defaults(run=handler)
    return parser


def _add_detector_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--k", type=int, help="number of clusters; default: the detector's"
    )
    parser.add_argument(
        "--factor", type=float, help="limit factor; default: the detector's"
    )
    parser.add_argument(
        "--seed", type=int, help="seed of the fit and the sample; default: 1"
    )
    parser.add_argument(
        "--method", choices=METHODS, help="how k-means is fitted; default: lloyd"
    )


def _detect(spark: SparkSession, args: argparse.Namespace) -> str:
    """Fit a detector to the points and report their outliers."""
    supported = inspect.signature(text_files.DETECTORS[args.detector]).parameters
    if unsupported := [name for name in _get_settings(args) if name not in supported]:
        raise SystemExit(
            f"the {args.detector} detector has no setting {', '.join(unsupported)}"
        )
    text_files.detect_in_files(
        spark, args.input, args.report, args.detector, **_get_settings(args)
    )
    return args.report


def _calibrate(spark: SparkSession, args: argparse.Namespace) -> str:
    """Fit the centroid detector to the points and save it."""
    text_files.calibrate_on_files(spark, args.input, args.model, **_get_settings(args))
    return args.model


def _score(spark: SparkSession, args: argparse.Namespace) -> str:
    """Report the points that a saved detector flags."""
    scored_df = text_files.score_files(spark, args.input, args.model)
    return write_report(filter_outliers(scored_df, "x", "y"), args.report)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> str:
    """Load the points into a Parquet table, and set all other lines aside."""
    text_files.ingest_files(spark, args.input, args.table, args.quarantine)
    return args.table


def _get_settings(args: argparse.Namespace) -> dict:
    return {
        name: value for name in _SETTINGS if (value := vars(args).get(name)) is not None
    }
