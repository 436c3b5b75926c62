"""Train on the valid rows of raw deliveries, and score only claims with no unseen category codes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, size, when

from tabfit.functions.draws import DEFAULT_SEED
from tabfit.models.ensembles import Forest, Learner, TreeModel
from tabfit.models.examples import stage_examples
from tabfit.models.features import MAX_CODES, FeatureSpace
from tabfit.operators.deliveries import LABELLED_PREFIX
from tabfit.operators.validation import split_valid_invalid
from tabfit.severity.scoring import score_and_check
from tabfit.sources import files
from tabfit.sources.csv_files import write_predictions
from tabfit.streaming.ingest import DeliveryIngest

log = logging.getLogger(__name__)


def train_and_score(
    landing_dir: str,
    unlabelled: DataFrame,
    output: str,
    learner: Learner = Forest(),
    strict: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train on the files under ``landing_dir/train``, save the model, and reload it to score ``unlabelled``.

    Returns each claim's ``outcome`` (incomplete, unseen_code or scored), its ``unseen_columns``, its
    ``prediction`` if it was scored, and ``n_trained``, the training row count. If ``strict``, an unseen
    code raises an error. The ingested tables, their ``quarantine``, the ``incomplete`` claims, the
    ``model`` and the ``predictions`` are written under ``output``, which must not already exist.
    """
    spark = unlabelled.sparkSession
    files.require_absent(spark, output)
    log.info("Reading the deliveries in %s", landing_dir)
    labelled = _load_valid_claims(spark, landing_dir, output)

    log.info("Preparing the features")
    space = FeatureSpace.learn([labelled], max_bins=MAX_CODES, one_scan=True)
    examples = stage_examples(space, labelled)
    n_trained = examples.count()

    log.info("Fitting %s on %d lines", learner, n_trained)
    learner.with_bins_for(space).fit(space, examples, seed, n_trained).save(
        spark, f"{output}/model"
    )

    log.info("Scoring with the saved model")
    predictions = score_and_check(
        TreeModel.load(spark, f"{output}/model"), unlabelled, strict
    )
    is_scored = col("usable") & (size("unseen_columns") == 0)
    write_predictions(predictions.filter(is_scored), f"{output}/predictions")
    return predictions.select(
        "id",
        when(is_scored, "scored")
        .when(col("usable"), "unseen_code")
        .otherwise("incomplete")
        .alias("outcome"),
        "unseen_columns",
        when(is_scored, col("prediction")).alias("prediction"),
        lit(n_trained).cast("long").alias("n_trained"),
    )


def _load_valid_claims(spark: SparkSession, landing_dir: str, output: str) -> DataFrame:
    """Ingest deliveries and return the complete labelled claims. Store rejected rows and log their counts."""
    ingest = DeliveryIngest(spark, landing_dir, output)
    ingest.catch_up()
    complete_claims, incomplete_claims = split_valid_invalid(ingest.labelled.read())
    incomplete_claims.write.parquet(f"{output}/incomplete")
    quarantined = ingest.quarantine.read(
        col("file_name").startswith(LABELLED_PREFIX)
    ).select("file_name", "reason")
    rejected = quarantined.union(
        spark.read.parquet(f"{output}/incomplete").select(
            "file_name", lit("incomplete")
        )
    )
    for row in sorted(
        rejected.groupBy("reason")
        .agg(count("*"), count_distinct("file_name"))
        .collect()
    ):
        log.warning("Set aside as %s: %d lines of %d files", *row)
    return complete_claims
