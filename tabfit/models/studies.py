"""Experiments for model selection, training set sizing and feature selection."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, struct, when

from tabfit.concurrency import run_concurrently
from tabfit.functions import draws, metrics
from tabfit.models.ensembles import Boosting, Forest, Learner
from tabfit.models.examples import get_fit_parallelism, prepare
from tabfit.models.linear import fit_ridge
from tabfit.models.tuning import dealt_into_folds
from tabfit.operators.frames import create_small_dataframe


def predict_out_of_fold(
    labelled: DataFrame,
    learner: Learner,
    num_folds: int = 10,
    seed: int = draws.DEFAULT_SEED,
) -> DataFrame:
    """Return the ``fold``, ``label`` and out-of-fold ``prediction`` for each complete claim."""
    space, examples = prepare(labelled)
    with dealt_into_folds(
        space, examples, draws.assign_random_fold(num_folds, seed), num_folds
    ) as folds:
        fold_ids = [
            fold_id for fold_id in range(num_folds) if folds.can_measure(fold_id)
        ]
        fits = [
            partial(folds.fit_without, fold_id, learner, seed) for fold_id in fold_ids
        ]
        models = run_concurrently(
            labelled.sparkSession, fits, get_fit_parallelism(folds.examples)
        )

    # The models collapse into one conditional expression, so each row is scored only by its fold's model.
    scored_df = examples.withColumn("fold", folds.fold)
    prediction = lit(None).cast("double")
    for fold_id, model in zip(fold_ids, models, strict=True):
        scored_df = model.transform(scored_df, f"without_{fold_id}")
        prediction = when(col("fold") == fold_id, col(f"without_{fold_id}")).otherwise(
            prediction
        )
    return scored_df.select(
        "id", "fold", "label", prediction.alias("prediction")
    ).dropDuplicates(["id"])


def learning_curve(
    labelled: DataFrame,
    learner: Learner,
    percents: Sequence[int] = (10, 25, 50, 100),
    seed: int = draws.DEFAULT_SEED,
) -> DataFrame:
    """Fit models on nested samples of the training split and compute all their MAEs in one pass."""
    space, examples = prepare(labelled)
    in_training = draws.in_training(seed)
    samples = {
        percent: in_training & draws.in_sample(percent / 100, seed)
        for percent in percents
    }
    summaries = (
        struct(count_if(mask), avg(when(mask, col("label"))))
        for mask in samples.values()
    )
    n_validation, *summaries = examples.agg(count_if(~in_training), *summaries).first()
    sizes = {
        percent: n_rows for percent, (n_rows, _) in zip(samples, summaries, strict=True)
    }
    means = {
        percent: mean
        for percent, (n_rows, mean) in zip(samples, summaries, strict=True)
        if n_rows
    }

    fits = [
        partial(
            learner.fit, space, examples.filter(samples[percent]), seed, sizes[percent]
        )
        for percent in means
    ]
    models = run_concurrently(
        labelled.sparkSession, fits, get_fit_parallelism(examples)
    )
    metric_exprs = []
    for (percent, mean), model in zip(means.items(), models, strict=True):
        examples = model.transform(examples, f"from_{percent}")
        error = F.abs(col("label") - col(f"from_{percent}"))
        baseline_error = F.abs(col("label") - mean)
        cases = (
            (samples[percent], error),
            (~in_training, error),
            (~in_training, baseline_error),
        )
        metric_exprs.append(struct(*(avg(when(mask, value)) for mask, value in cases)))
    errors = (
        dict(zip(means, examples.agg(*metric_exprs).first(), strict=True))
        if means
        else {}
    )
    return create_small_dataframe(
        labelled.sparkSession,
        [
            (percent, sizes[percent], n_validation, *errors.get(percent, [None] * 3))
            for percent in samples
        ],
        "sample_percent int, n_training bigint, n_validation bigint, "
        "training_mae double, validation_mae double, baseline_mae double",
    )


def compare_learners(
    labelled: DataFrame,
    forest: Forest = Forest(),
    boosting: Boosting = Boosting(),
    seed: int = draws.DEFAULT_SEED,
) -> DataFrame:
    """Compute all five metrics on both splits for a mean baseline, ridge regression, a forest and boosted trees."""
    space, examples = prepare(labelled)
    train_df = examples.filter(draws.in_training(seed))
    fits = {
        "boosted": partial(boosting.fit, space, train_df, seed),
        "forest": partial(forest.fit, space, train_df, seed),
        "linear": partial(fit_ridge, space, train_df),
    }
    models = run_concurrently(
        labelled.sparkSession, fits.values(), get_fit_parallelism(examples)
    )
    scored_df = examples.withColumn("mean", train_df.select(avg("label")).scalar())
    for name, model in zip(fits, models, strict=True):
        scored_df = model.transform(scored_df, name)

    learners = ["mean", *fits]
    metric_exprs = (
        struct(F.count("*"), *metrics.all_metrics("label", name)).alias(name)
        for name in learners
    )
    by_split = {
        row[0]: row
        for row in scored_df.groupBy(draws.assign_split(seed))
        .agg(*metric_exprs)
        .collect()
    }
    empty_metrics = (0, *[None] * len(metrics.METRICS))
    rows = [
        (name, split, *(by_split[split][name] if split in by_split else empty_metrics))
        for name in learners
        for split in draws.SPLITS
    ]
    metrics_ddl = ", ".join(f"{name} double" for name in metrics.METRICS)
    return create_small_dataframe(
        labelled.sparkSession,
        rows,
        f"learner string, split_name string, n_rows bigint, {metrics_ddl}",
    )


def refit_on_top_features(
    labelled: DataFrame,
    learner: Learner,
    count: int = 20,
    seed: int = draws.DEFAULT_SEED,
) -> DataFrame:
    """Compare importances and validation MAE before and after refitting on the top ``count`` features."""
    space, examples = prepare(labelled)
    in_training = draws.in_training(seed)
    full_model = learner.fit(space, examples.filter(in_training), seed)
    importance = full_model.importances()
    reduced_space = space.only(
        sorted(space.columns, key=lambda column: -importance[column])[:count]
    )

    slicer = VectorSlicer(
        inputCol="all_features", outputCol="features", names=reduced_space.names
    )
    reduced_df = slicer.transform(
        full_model.transform(examples, "full").withColumnRenamed(
            "features", "all_features"
        )
    )
    refit_model = learner.fit(reduced_space, reduced_df.filter(in_training), seed)
    refit_importance = refit_model.importances()

    scored_df = refit_model.transform(reduced_df.filter(~in_training), "refit")
    scored_df = scored_df.withColumn(
        "baseline", examples.filter(in_training).select(avg("label")).scalar()
    )
    errors = scored_df.agg(
        *(metrics.mae("label", name) for name in ("full", "refit", "baseline"))
    ).first()
    return create_small_dataframe(
        labelled.sparkSession,
        [
            (c, importance[c], c in refit_importance, refit_importance.get(c), *errors)
            for c in space.columns
        ],
        "column_name string, importance double, kept boolean, refit_importance double, "
        "full_mae double, refit_mae double, baseline_mae double",
    )
