"""Deduplicate a message stream, regardless of how many duplicates arrive or how late they are."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key: str = "message_id") -> DataFrame:
    """Keep the first row for each value of the integer column ``key``. Rows sharing a key must be identical.

    Streaming ``dropDuplicates`` shuffles all rows for a key to the task that holds its state. To avoid
    skew from a heavily duplicated message, each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
