"""Command-line interface. Run ``python -m tabfit <command>``, or pass ``__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tabfit import claims
from tabfit.functions.draws import DEFAULT_SEED
from tabfit.models.ensembles import Boosting, Forest
from tabfit.plans.catalog import ready_made_jobs
from tabfit.session import build_session, object_store_settings
from tabfit.severity.job import SeverityJob
from tabfit.severity.recipes import Recipe, RidgeSearch, TreeSearch
from tabfit.severity.scoring import score_with_saved_model
from tabfit.sources import files
from tabfit.sources.csv_files import MANY_FILES_SETTING, read_claims
from tabfit.streaming.ingest import DeliveryIngest

log = logging.getLogger(__name__)

# A command handler, called after its options are validated and the Spark session has started.
Action = Callable[[SparkSession], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting before Spark starts if the options are invalid."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        settings = object_store_settings(options.s3_access_key, options.s3_secret_key)
        action = options.prepare(options)
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tabfit").setLevel(logging.INFO)
    action(build_session(f"tabfit {options.command}", settings))


def _build_train_action(options: argparse.Namespace) -> Action:
    job = SeverityJob(
        options.recipe(options),
        output=options.output,
        train_sample=options.train_sample,
        test_sample=options.test_sample,
        seed=options.seed,
        excluded=options.exclude,
        drop_wide=options.drop_wide,
        single_file=not options.many_files,
    )

    def run(spark: SparkSession) -> None:
        for path in (options.save_model, options.save_report):
            files.require_absent(spark, path)
        result = job.run_on_csv(
            spark, options.train, options.test, options.infer_schema
        )
        if options.save_model:
            result.model.save(spark, options.save_model)
        if options.save_report:
            files.write_text(spark, options.save_report, result.report.to_text() + "\n")

    return run


def _build_forest_search(options: argparse.Namespace) -> Recipe:
    grid = Forest.grid(
        num_trees=options.num_trees,
        max_depth=options.max_depth,
        max_bins=options.max_bins,
    )
    return TreeSearch(grid, options.num_folds, options.parallelism)


def _build_boosting_search(options: argparse.Namespace) -> Recipe:
    grid = Boosting.grid(max_iter=options.max_iter, max_depth=options.max_depth)
    return TreeSearch(grid, options.num_folds, options.parallelism)


def _build_ridge_search(options: argparse.Namespace) -> Recipe:
    return RidgeSearch(options.penalties, options.num_folds)


def _build_score_action(options: argparse.Namespace) -> Action:
    def run(spark: SparkSession) -> None:
        files.require_absent(spark, options.output)
        log.info("Reading %s", options.test)
        unlabelled_df, malformed_df = read_claims(
            spark, options.test, options.infer_schema
        )
        if n_malformed := malformed_df.count():
            log.warning(
                "Set aside %d lines with too few or too many fields", n_malformed
            )
        score_with_saved_model(
            options.model,
            unlabelled_df,
            options.output,
            not options.many_files,
            options.strict,
        )

    return run


def _build_ingest_action(options: argparse.Namespace) -> Action:
    def run(spark: SparkSession) -> None:
        DeliveryIngest(spark, options.landing, options.output).start(
            options.every
        ).awaitTermination()

    return run


def _build_job_action(options: argparse.Namespace) -> Action:
    job = ready_made_jobs()[options.job]
    requires_output = "output" in inspect.signature(job).parameters
    if requires_output and not options.output:
        raise ValueError(
            f"{options.job} stores files, tables or a position, so it needs an --output to keep them in"
        )
    if options.output and not requires_output:
        raise ValueError(
            f"{options.job} stores nothing but its result, so it takes no --output"
        )

    def run(spark: SparkSession) -> None:
        files.require_absent(spark, options.result)
        if options.many_files:
            spark.conf.set(MANY_FILES_SETTING, "true")
        result_df = job(
            spark,
            options.data_dir,
            **({"output": options.output} if options.output else {}),
        )
        if options.result:
            result_df.write.parquet(options.result)
        else:
            result_df.show()

    return run


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabfit", description="Model what insurance claims cost, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, description: str, **defaults: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--s3-access-key",
            help="for s3:// and s3a:// paths; by default the cluster's own",
        )
        subparser.add_argument("--s3-secret-key")
        subparser.set_defaults(**defaults)
        return subparser

    forest = add_command(
        "forest",
        "Cross-validate random forests and predict.",
        prepare=_build_train_action,
        recipe=_build_forest_search,
    )
    _add_tree_options(forest, Forest())
    boosted = add_command(
        "boosted",
        "Cross-validate boosted trees and predict.",
        prepare=_build_train_action,
        recipe=_build_boosting_search,
    )
    _add_tree_options(boosted, Boosting())

    linear = add_command(
        "linear",
        "Cross-validate ridge regressions and predict.",
        prepare=_build_train_action,
        recipe=_build_ridge_search,
    )
    _add_training_options(linear)
    linear.add_argument(
        "--penalties",
        type=_make_list_parser(float),
        default=RidgeSearch().penalties,
        metavar="X[,X...]",
    )

    score = add_command(
        "score", "Predict with a saved model.", prepare=_build_score_action
    )
    score.add_argument(
        "--model", required=True, help="a folder written by --save-model"
    )
    score.add_argument(
        "--strict",
        action="store_true",
        help="fail on a code that the model has never seen",
    )
    _add_scoring_options(score, output_required=True)

    ingest = add_command(
        "ingest",
        "Load delivered CSV files into typed tables and a quarantine.",
        prepare=_build_ingest_action,
    )
    ingest.add_argument(
        "--landing",
        required=True,
        help="the folder under whose train/ and test/ the files arrive",
    )
    ingest.add_argument(
        "--output",
        required=True,
        help="the folder for the tables and the saved position",
    )
    ingest.add_argument(
        "--every",
        help='keep watching at an interval such as "1 minute"; by default stop when done',
    )

    run = add_command(
        "run",
        "Run a ready-made job over a folder of Parquet tables.",
        prepare=_build_job_action,
    )
    run.add_argument(
        "job", choices=ready_made_jobs(), metavar="JOB", help="one of: %(choices)s"
    )
    run.add_argument(
        "--data-dir",
        required=True,
        help="the folder with claims_train.parquet and the other tables",
    )
    run.add_argument(
        "--output",
        help="needed by a job that stores files, tables or a position: where to keep them",
    )
    run.add_argument(
        "--result",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )
    run.add_argument(
        "--many-files",
        action="store_true",
        help="write any predictions in parallel, as parts",
    )
    return parser


def _add_scoring_options(
    parser: argparse.ArgumentParser, output_required: bool
) -> None:
    parser.add_argument(
        "--test", required=True, help="a CSV file or folder of claims to score"
    )
    parser.add_argument(
        "--output", required=output_required, help="a new folder for the id,loss file"
    )
    parser.add_argument(
        "--many-files",
        action="store_true",
        help="write the predictions in parallel, as parts",
    )
    parser.add_argument(
        "--infer-schema",
        action="store_true",
        help="take number types from the data, not the names",
    )


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--train", required=True, help="a CSV file or folder of claims with a loss"
    )
    _add_scoring_options(parser, output_required=False)
    parser.add_argument(
        "--num-folds", type=int, default=10, help="default: %(default)s"
    )
    parser.add_argument(
        "--train-sample",
        type=float,
        default=1.0,
        help="the share of --train to use, from 0 to 1",
    )
    parser.add_argument(
        "--test-sample",
        type=float,
        default=1.0,
        help="the share of --test to score, from 0 to 1",
    )
    parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="default: %(default)s"
    )
    parser.add_argument(
        "--exclude",
        type=_make_list_parser(str),
        default=claims.HIGH_CARDINALITY_COLUMNS,
        metavar="COLUMN[,COLUMN...]",
        help=f"columns not to learn from; default: {','.join(claims.HIGH_CARDINALITY_COLUMNS)}",
    )
    parser.add_argument(
        "--drop-wide",
        action="store_true",
        help="also leave out categories with more codes than bins",
    )
    parser.add_argument(
        "--save-model",
        help="a new folder for the model, its category indexes and feature order",
    )
    parser.add_argument(
        "--save-report", help="a new text file for the report, which is also logged"
    )


def _add_tree_options(
    parser: argparse.ArgumentParser, defaults: Forest | Boosting
) -> None:
    _add_training_options(parser)
    for name, value in vars(defaults).items():
        flag = f"--{name.replace('_', '-')}"
        help_text = f"values to try; default: {value}"
        parser.add_argument(
            flag,
            type=_make_list_parser(int),
            default=[value],
            metavar="N[,N...]",
            help=help_text,
        )
    parser.add_argument(
        "--parallelism",
        type=int,
        help="fits to run at once; by default enough to fill the cluster",
    )


def _make_list_parser(convert: Callable[[str], object]) -> Callable[[str], list]:
    def comma_separated(text: str) -> list:
        return [convert(item) for item in text.split(",") if item]

    return comma_separated
