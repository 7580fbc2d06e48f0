"""Command line for the main jobs: preprocess, export, train, list the runs, and score."""

import argparse
import json
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from loanloom.models.classifier import DEFAULT_MODEL, MODELS
from loanloom.operators.categories import MAX_LISTED_VALUES
from loanloom.operators.neighbours import APPROXIMATE, EXACT
from loanloom.plans.handoff import export_matrix, import_matrix
from loanloom.plans.matrix import FeatureMatrix, preprocess
from loanloom.plans.preparation import ImbalanceStrategy
from loanloom.plans.sampling import SEED
from loanloom.plans.scoring import score_applications
from loanloom.plans.training import TEST_METRICS, load_run_records, train
from loanloom.session import start_local_session, start_session
from loanloom.sources.files import Location
from loanloom.sources.tables import APPLICANT_KEY, TARGET, InputConventions

_MULTILINE_ARG_OPTIONS = {
    "action": "store_true",
    "help": "history CSV files may hold quoted line breaks",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    spark = (
        start_local_session("loanloom", options.trial)
        if options.trial
        else start_session("loanloom")
    )
    options.command(spark, options)


def _preprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    conventions = InputConventions(
        options.id_column, options.label_column, options.multiline
    )
    location = Location(spark, options.workspace) / "matrix"
    preprocess(options.data_dir, location, conventions, options.max_listed_values)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    matrix = FeatureMatrix.read(Location(spark, options.workspace) / "matrix")
    export_matrix(
        matrix, Location(spark, options.output), options.id_column, options.label_column
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.csv:
        location = Location(spark, options.workspace) / "matrix"
        import_matrix(
            Location(spark, options.csv),
            location,
            options.id_column,
            options.label_column,
        )
    run = train(
        Location(spark, options.workspace),
        options.model,
        remedy=options.remedy,
        seed=options.seed,
        reach=APPROXIMATE if options.approximate_neighbours else EXACT,
        **dict(options.overrides),
    )
    print(json.dumps({"model": (run.folder / "model").uri, **run.record}, indent=2))


def _list_runs(spark: SparkSession, options: argparse.Namespace) -> None:
    runs_df = load_run_records(Location(spark, options.workspace))
    summary_df = runs_df.select("run_id", "remedy", *TEST_METRICS).orderBy(
        "run_id", ascending=False
    )
    summary_df.show(options.latest, truncate=False)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    model_location = Location(spark, options.model)
    output_location = Location(spark, options.output)
    score_applications(
        model_location, options.data_dir, output_location, options.multiline
    )


def _parse_override(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not NAME=NUMBER or NAME=[LIST]"
        ) from None


def _add_column_name_args(
    parser: argparse.ArgumentParser,
    help_suffix: str,
    key: str | None,
    label: str | None,
) -> None:
    parser.add_argument(
        "--id-column", default=key, help=f"name of the applicant's id {help_suffix}"
    )
    parser.add_argument(
        "--label-column", default=label, help=f"name of the outcome {help_suffix}"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="loanloom", description=__doc__)
    parser.add_argument(
        "--trial", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    subparser = subparsers.add_parser(
        "preprocess", help="build and store the feature matrix"
    )
    subparser.add_argument(
        "data_dir", help="folder of the seven input tables, as Parquet or CSV"
    )
    subparser.add_argument(
        "workspace", help="folder for the matrix, the split and the runs"
    )
    _add_column_name_args(subparser, "in the inputs", APPLICANT_KEY, TARGET)
    subparser.add_argument("--multiline", **_MULTILINE_ARG_OPTIONS)
    subparser.add_argument(
        "--max-listed-values",
        type=int,
        default=MAX_LISTED_VALUES,
        help="how many count columns one category of the history may have",
    )
    subparser.set_defaults(command=_preprocess)

    subparser = subparsers.add_parser(
        "export", help="write the flat feature matrix as headed CSV"
    )
    subparser.add_argument("workspace")
    subparser.add_argument("output", help="folder for the CSV files")
    _add_column_name_args(subparser, "in the files", None, None)
    subparser.set_defaults(command=_export)

    subparser = subparsers.add_parser("train", help="train, evaluate and save a model")
    subparser.add_argument("workspace")
    subparser.add_argument(
        "--csv", help="a flat CSV matrix that first takes the place of the workspace's"
    )
    _add_column_name_args(subparser, "in that CSV", APPLICANT_KEY, TARGET)
    subparser.add_argument("--model", choices=list(MODELS), default=DEFAULT_MODEL)
    subparser.add_argument(
        "--remedy",
        choices=list(map(str, ImbalanceStrategy)),
        default=ImbalanceStrategy.OVERSAMPLE,
    )
    subparser.add_argument("--seed", type=int, default=SEED)
    subparser.add_argument(
        "--approximate-neighbours", action="store_true", help="oversample faster"
    )
    subparser.add_argument(
        "--set",
        dest="overrides",
        metavar="NAME=VALUE",
        type=_parse_override,
        action="append",
        default=[],
        help="override a model setting, such as depth=4",
    )
    subparser.set_defaults(command=_train)

    subparser = subparsers.add_parser(
        "runs", help="compare the test metrics of finished runs"
    )
    subparser.add_argument("workspace")
    subparser.add_argument(
        "--latest", type=int, default=50, help="how many runs to show"
    )
    subparser.set_defaults(command=_list_runs)

    subparser = subparsers.add_parser(
        "score", help="score undecided applications with a saved model"
    )
    subparser.add_argument("model", help="the model folder of a run")
    subparser.add_argument(
        "data_dir", help="folder of application_new and the history tables"
    )
    subparser.add_argument("output", help="folder for the table of scores")
    subparser.add_argument("--multiline", **_MULTILINE_ARG_OPTIONS)
    subparser.set_defaults(command=_score)
    return parser
