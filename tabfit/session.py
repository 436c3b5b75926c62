"""Create and configure the Spark session for tabfit jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

S3A_FILE_SYSTEM = "org.apache.hadoop.fs.s3a.S3AFileSystem"

# Spark reads these only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Generated code for wide rows takes seconds to compile, so keep it cached between jobs.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression is slow on tables this wide.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# These make generated code several times faster on tables with dozens of columns, without affecting results.
WIDE_TABLE_SETTINGS = {
    # The JVM does not JIT-compile methods above this size, so Spark should split its code rather than exceed it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Omit the codegen stage ID so stages that apply the same logic to different columns share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    app_name: str = "tabfit", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override all other config, including ``spark-submit`` options."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    set_if_missing(spark, WIDE_TABLE_SETTINGS)
    return spark


def set_if_missing(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting to a running session unless it is already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def shuffling_into(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count and disable AQE coalescing, which depends on compressed size.

    Unlike ``repartition``, this still lets Spark split skewed join partitions.
    """
    overrides = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_settings = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def object_store_settings(
    access_key: str | None = None, secret_key: str | None = None
) -> dict[str, str]:
    """Return settings for accessing ``s3://`` and ``s3a://`` paths with the given credentials.

    Without keys the result is empty, and the cluster's own credentials apply. Hadoop reads these
    settings once, so they must be passed to :func:`build_session` rather than set later.
    """
    if not access_key and not secret_key:
        return {}
    if not (access_key and secret_key):
        raise ValueError("give both the access key and the secret key, or neither")
    return {
        "spark.hadoop.fs.s3.impl": S3A_FILE_SYSTEM,
        "spark.hadoop.fs.s3a.impl": S3A_FILE_SYSTEM,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
    }
