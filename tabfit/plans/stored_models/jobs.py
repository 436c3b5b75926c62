"""Scoring and inspection jobs for the models stored in ``tree_nodes``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from tabfit.concurrency import run_concurrently
from tabfit.models import inspection, what_if
from tabfit.models.intervals import add_intervals
from tabfit.models.reasons import compute_top_contributions
from tabfit.models.stored import load_model, load_models, predictions_by_model
from tabfit.operators.frames import deduplicate_by_key, union_all
from tabfit.operators.reserves import weekly_reserves
from tabfit.sources import files
from tabfit.sources.csv_files import write_predictions
from tabfit.sources.scratch import checkpointed, create_scratch_folder
from tabfit.sources.tables import read_tables


def score_stored_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score every unlabelled claim with each stored model, and write one ``id,loss`` file per model."""
    test, tree_nodes = read_tables(spark, data_dir, "claims_test", "tree_nodes")
    models = load_models(tree_nodes)
    output_folder = output or create_scratch_folder(spark, "scores")
    paths = {model.name: f"{output_folder}/{model.name}" for model in models}
    for path in paths.values():
        files.require_absent(spark, path)

    claim_predictions = deduplicate_by_key(
        test.select("id", predictions_by_model(models).alias("predictions")), "id"
    )
    scored = (
        checkpointed(claim_predictions)
        .select("id", inline("predictions"))
        .select("model_name", "id", "prediction")
    )
    tasks = [
        partial(
            write_predictions, scored.filter(col("model_name") == name), paths[name]
        )
        for name in paths
    ]
    run_concurrently(spark, tasks)
    return scored


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each unlabelled claim with the boosted model and add a 90% prediction interval."""
    train, test, tree_nodes = read_tables(
        spark, data_dir, "claims_train", "claims_test", "tree_nodes"
    )
    prediction = load_model(tree_nodes, "boosted").prediction().alias("prediction")
    return add_intervals(
        test.select("id", prediction).distinct(),
        train.select("id", "loss", prediction).distinct(),
    )


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's top three feature contributions by magnitude for each unlabelled claim."""
    train, test, tree_nodes = read_tables(
        spark, data_dir, "claims_train", "claims_test", "tree_nodes"
    )
    return compute_top_contributions(load_model(tree_nodes, "boosted"), train, test)


def stored_model_error_by_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error on the labelled claims by number of trees, to help choose the ensemble size."""
    train, tree_nodes = read_tables(spark, data_dir, "claims_train", "tree_nodes")
    models = load_models(tree_nodes)
    tasks = [
        partial(
            inspection.error_by_trees, model, train, averaged=model.name == "forest"
        )
        for model in models
    ]
    return union_all(run_concurrently(spark, tasks))


def stored_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored forest's feature importances on the current labelled claims."""
    train, tree_nodes = read_tables(spark, data_dir, "claims_train", "tree_nodes")
    return inspection.split_importance(load_model(tree_nodes, "forest"), train)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the boosted model's error when each feature is permuted across claims."""
    train, tree_nodes = read_tables(spark, data_dir, "claims_train", "tree_nodes")
    return what_if.permutation_importance(load_model(tree_nodes, "boosted"), train)


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean prediction as one numeric feature varies from 0 to 1."""
    test, tree_nodes = read_tables(spark, data_dir, "claims_test", "tree_nodes")
    tasks = [
        partial(what_if.partial_dependence, model, test)
        for model in load_models(tree_nodes)
    ]
    return union_all(run_concurrently(spark, tasks))


def open_claim_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the total predicted cost of each week's open claims with their final settled cost."""
    feed, settlements, tree_nodes = read_tables(
        spark, data_dir, "claim_feed", "claim_settlements", "tree_nodes"
    )
    return weekly_reserves(
        feed, settlements, load_model(tree_nodes, "boosted").prediction()
    )
