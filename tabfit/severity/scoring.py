"""Score claims with a previously fitted model, handling category codes not seen in training."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from tabfit.models.ensembles import TreeModel
from tabfit.models.examples import Model, encode, encode_valid_rows
from tabfit.models.linear import LinearModel
from tabfit.operators.frames import deduplicate_by_key
from tabfit.operators.validation import require_columns
from tabfit.sources import files
from tabfit.sources.csv_files import write_predictions
from tabfit.sources.scratch import written

log = logging.getLogger(__name__)


class UnseenCodesError(ValueError):
    """Raised when claims contain category codes not seen in training."""


def load_saved_model(spark: SparkSession, folder: str) -> Model:
    return (LinearModel if LinearModel.is_saved_in(spark, folder) else TreeModel).load(
        spark, folder
    )


def score_claims(model: Model, unlabelled: DataFrame) -> DataFrame:
    """Return ``id`` and ``prediction`` for each valid claim, deduplicated by ``id``."""
    _require_scorable(model, unlabelled)
    scored = model.transform(encode_valid_rows(model.space, unlabelled.drop("loss")))
    return scored.select("id", "prediction").dropDuplicates(["id"])


def score_and_check(
    model: Model, unlabelled: DataFrame, strict: bool = False
) -> DataFrame:
    """Return one row per claim with ``id``, ``usable``, ``unseen_columns`` and ``prediction``.

    Logs the number of claims with unseen codes per column, or raises ``UnseenCodesError`` if ``strict``.
    Tree models treat an unseen code as the column's most frequent code; in a linear model it contributes zero.
    """
    _require_scorable(model, unlabelled)
    encoded = encode(
        model.space,
        unlabelled.drop("loss"),
        model.space.unknown_columns().alias("unseen_columns"),
    )
    scored = written(
        deduplicate_by_key(
            model.transform(encoded).select(
                "id", "usable", "unseen_columns", "prediction"
            ),
            "id",
        )
    )
    # Safe to collect: at most one row per feature.
    unseen_counts = dict(
        scored.select(explode("unseen_columns").alias("name"))
        .groupBy("name")
        .count()
        .collect()
    )
    if unseen_counts:
        summary = ", ".join(
            f"{unseen_counts[column]} in {column}"
            for column in model.space.columns
            if column in unseen_counts
        )
        if strict:
            raise UnseenCodesError(
                f"claims with a code that the model has never seen: {summary}"
            )
        log.warning("Claims with a code that the model has never seen: %s", summary)
    return scored


def score_with_saved_model(
    model_folder: str,
    unlabelled: DataFrame,
    output: str | None = None,
    single_file: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Score valid claims using only a saved model, and write the predictions if ``output`` is given."""
    spark = unlabelled.sparkSession
    files.require_absent(spark, output)
    log.info("Scoring with the model in %s", model_folder)
    scored = score_and_check(load_saved_model(spark, model_folder), unlabelled, strict)
    return write_predictions(scored.filter("usable"), output, single_file)


def _require_scorable(model: Model, unlabelled: DataFrame) -> None:
    require_columns(unlabelled, ["id", *model.space.columns], "the input to score")
    if (
        not model.is_fitted
        and not encode_valid_rows(model.space, unlabelled.drop("loss")).isEmpty()
    ):
        raise ValueError(
            "there are claims to score, but the model had no usable labelled claims to learn from"
        )
