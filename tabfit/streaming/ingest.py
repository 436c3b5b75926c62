"""Ingest delivered CSV files into typed tables with exactly-once semantics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.streaming import DataStreamWriter

from tabfit import claims
from tabfit.concurrency import run_concurrently
from tabfit.operators.deliveries import (
    expected_header,
    line_status,
    parse_and_quarantine_lines,
)
from tabfit.operators.frames import union_all
from tabfit.sources import files
from tabfit.sources.committed import CommittedTable
from tabfit.sources.scratch import cached
from tabfit.streaming.job import StreamJob

# Also bounds the size of the header table (one row per file) that each batch broadcasts.
FILES_PER_BATCH = 10_000


class DeliveryIngest(StreamJob):
    """Ingests the files under ``landing/train`` and ``landing/test`` into three tables.

    Valid lines are parsed with the declared schema and appended to ``labelled`` or ``unlabelled``.
    Invalid lines go to ``quarantine`` with a rejection reason. Use :meth:`start` to watch the
    directory, or :meth:`catch_up` for an incremental batch run that skips files already ingested.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        if not 1 <= files_per_batch <= FILES_PER_BATCH:
            raise ValueError(
                f"files_per_batch must be from 1 to {FILES_PER_BATCH:,}, not {files_per_batch}"
            )
        super().__init__(spark, folder)
        self.landing = landing
        self.files_per_batch = files_per_batch
        self.labelled = self._table("labelled", claims.LABELLED_SCHEMA.toDDL())
        self.unlabelled = self._table("unlabelled", claims.UNLABELLED_SCHEMA.toDDL())
        self.quarantine = self._table("quarantine", "reason string, line_text string")

    def writer(self) -> DataStreamWriter:
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=self.files_per_batch
        )
        uri_path = regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "")
        path = url_decode(replace(uri_path, lit("+"), lit("%2B")))
        root = files.absolute_path(self.spark, self.landing).rstrip("/")
        lines = reader.text(self.landing).select(
            substr(path, lit(len(root) + 2)).alias("file_name"),
            col("value").alias("line_text"),
            (col("_metadata.file_block_start") == 0).alias("in_first_block"),
        )
        return lines.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        """Return all valid claims with their source ``file_name``. ``loss`` is null for unlabelled claims."""
        return union_all([self.labelled.read(), self.unlabelled.read()])

    def _table(self, name: str, columns_ddl: str) -> CommittedTable:
        return CommittedTable(
            self.spark, f"{self.folder}/{name}", f"file_name string, {columns_ddl}"
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_with_status = batch_df.withColumns(
            {"row_no": monotonically_increasing_id(), "verdict": line_status()}
        )
        with cached(lines_with_status) as lines:
            tables = self.labelled, self.unlabelled, self.quarantine
            outputs = zip(
                tables, parse_and_quarantine_lines(_mark_headers(lines)), strict=True
            )
            run_concurrently(
                batch_df.sparkSession,
                [partial(table.append, df, batch_id) for table, df in outputs],
            )


def _mark_headers(lines: DataFrame) -> DataFrame:
    """Add ``is_header`` and ``header_ok`` flags to lines whose ``row_no`` increases in read order.

    Large files are split into blocks across tasks, so the header is the first line of the first block.
    """
    headers = lines.filter("in_first_block").groupBy("file_name")
    header_ok = min_by(col("line_text") == expected_header(), "row_no")
    headers = headers.agg(
        F.min("row_no").alias("header_row"), header_ok.alias("header_ok")
    )
    joined = lines.join(broadcast(headers), "file_name")
    return joined.selectExpr(
        "file_name",
        "line_text",
        "verdict",
        "row_no = header_row AS is_header",
        "header_ok",
    )
