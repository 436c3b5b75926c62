"""Jobs that build category vocabularies and encode categorical features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabfit.claims import HIGH_CARDINALITY_COLUMNS
from tabfit.models.examples import encode_valid_rows
from tabfit.models.features import FeatureSpace
from tabfit.operators.encoding import (
    CategoryIndexer,
    pool_rare_codes,
    target_encode,
    find_unseen_codes,
)
from tabfit.operators.frames import deduplicate_by_key, union_with_origin
from tabfit.operators.vocabulary import (
    build_vocabulary,
    extend_vocabulary,
    screen_columns,
    initialise_vocabulary,
)
from tabfit.sources.committed import CommittedTable
from tabfit.sources.scratch import create_scratch_folder
from tabfit.sources.tables import read_table, read_tables


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "claims_train", "claims_test")


def feature_column_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's role, plus its feature name and index if its cardinality is within the bin limit."""
    return screen_columns(_read_inputs(spark, data_dir))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and frequency index of each category code across labelled and unlabelled claims."""
    return build_vocabulary(_read_inputs(spark, data_dir)).drop("n_codes")


def vocabulary_extend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add new codes from the feed to the stored vocabulary, preserving existing indexes."""
    table = CommittedTable(spark, output or create_scratch_folder(spark, "vocabulary"))
    initialise_vocabulary(table, _read_inputs(spark, data_dir))
    return extend_vocabulary(table, read_table(spark, data_dir, "claim_feed"))


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category codes that appear in the unlabelled claims or the feed but not in the training data."""
    train, test, feed = read_tables(
        spark, data_dir, "claims_train", "claims_test", "claim_feed"
    )
    return find_unseen_codes(train, {"test": test, "feed": feed})


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each claim's categorical columns as frequency-ordered indexes."""
    train, test = _read_inputs(spark, data_dir)
    indexer = CategoryIndexer.fit(train, test)
    return indexer.index(
        union_with_origin(train=train, test=test), ["origin", "id"]
    ).drop("n_unknown")


def index_new_claims(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Index feed messages with the training vocabulary; unseen codes get a reserved index, or raise if ``strict``."""
    train, feed = read_tables(spark, data_dir, "claims_train", "claim_feed")
    indexed = CategoryIndexer.fit(train).index(
        feed, ["message_id", "id"], "error" if strict else "keep"
    )
    return deduplicate_by_key(indexed, "message_id")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a numeric feature vector for each complete claim."""
    train, test = _read_inputs(spark, data_dir)
    space = FeatureSpace.learn([train, test])
    encoded = union_with_origin(
        train=encode_valid_rows(space, train), test=encode_valid_rows(space, test)
    )
    return encoded.select("origin", "id", "label", col("values").alias("features"))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode categorical columns in sparse form, for models that would treat indexes as ordinal."""
    train, test = _read_inputs(spark, data_dir)
    return CategoryIndexer.fit(train, test).one_hot(
        union_with_origin(train=train, test=test), ["origin", "id"]
    )


def pool_wide_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce high-cardinality columns to 32 bins by pooling rare codes, so tree models can use them."""
    train, test = (
        df.select("id", *HIGH_CARDINALITY_COLUMNS)
        for df in _read_inputs(spark, data_dir)
    )
    return pool_rare_codes(
        union_with_origin(train=train, test=test), HIGH_CARDINALITY_COLUMNS
    ).drop(*HIGH_CARDINALITY_COLUMNS)


def target_encode_wide_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode high-cardinality columns as smoothed mean losses, without leaking a claim's own loss."""
    return target_encode(*_read_inputs(spark, data_dir), HIGH_CARDINALITY_COLUMNS)
