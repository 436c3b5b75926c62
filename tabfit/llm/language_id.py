"""Language identification using prediction by partial matching (PPM).

The predicted language is the one whose model compresses the text best.

A byte n-gram is packed into an integer as a leading 1 followed by its bytes. Shifting out the last byte
gives its context, and masking off the leading bytes gives the lower-order n-gram to back off to.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from tabfit.llm import arrays
from tabfit.llm.steps import (
    Batches,
    skew_join,
    map_batches,
    apply_arrow_udf,
    sanitise_text,
    unused_column_name,
    with_struct_fields,
)
from tabfit.llm.storage import stored, materialise_with_cleanup
from tabfit.operators.frames import collect_bounded, create_small_dataframe

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
MAX_ORDER = 6

# Pads the context before a text's first byte. This byte never occurs in UTF-8.
_START_BYTE = 0xFF
# The most frequent n-grams are selected by log-scale bucket, so the histogram has at most a few hundred rows.
_LEVELS_PER_DOUBLING = 8
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


class ContextTree:
    """A static PPM model of one language, using escape method C and full exclusion."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        """``grams`` must be sorted and include every suffix of each n-gram."""
        self.grams = grams
        self.counts = counts
        self.order = order
        offsets = arrays.run_offsets(grams >> 8)
        self.contexts = grams[offsets[:-1]] >> 8
        self.n_successors = np.diff(offsets)
        self.totals = np.add.reduceat(counts, offsets[:-1])
        # The counts that an escape from each context excludes from the next shorter context.
        parent_counts = np.zeros(len(grams), np.int64)
        for length in range(1, order + 1):
            order_mask = grams >> 8 * (length + 1) == 1
            parent_counts[order_mask] = counts[
                np.searchsorted(grams, _extract_suffixes(grams[order_mask], length))
            ]
        self.ruled_out = np.add.reduceat(parent_counts, offsets[:-1])

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode the last byte of each n-gram of ``order + 1`` bytes, given its context."""
        bits, excluded_total, n_excluded = np.zeros((3, len(grams)))
        unresolved = np.ones(len(grams), bool)
        for length in range(self.order + 1, 0, -1):
            rows = np.flatnonzero(unresolved)
            suffixes = _extract_suffixes(grams[rows], length)
            context_idx, context_found = _search_sorted(self.contexts, suffixes >> 8)
            rows = rows[context_found]
            context_idx = context_idx[context_found]
            gram_idx, gram_found = _search_sorted(self.grams, suffixes[context_found])
            escapes = self.n_successors[context_idx]
            total = self.totals[context_idx] - excluded_total[rows] + escapes
            bits[rows] += np.log2(
                total / np.where(gram_found, self.counts[gram_idx], escapes)
            )
            excluded_total[rows], n_excluded[rows], unresolved[rows] = (
                self.ruled_out[context_idx],
                escapes,
                ~gram_found,
            )
        bits[unresolved] += np.log2(256 - n_excluded[unresolved])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Byte n-gram counts for each of the ``languages``, which are sorted alphabetically.

    ``table`` holds all the counts, with the language index as ``lang``. If it has at most ``max_grams`` rows,
    ``counts`` also holds them in memory, as each language's sorted n-grams and their counts.
    """

    order: int
    languages: list[str]
    table: DataFrame
    counts: dict[str, tuple[np.ndarray, np.ndarray]] | None
    max_grams: int

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 3, max_grams: int = 2_000_000
    ) -> "LanguageModel":
        """Count the byte n-grams, with contexts of up to ``order`` bytes, in every ``text`` that has a ``lang``.

        ``max_grams`` limits how many entries are collected and broadcast. A larger model stays distributed
        and computes the same code lengths with joins. Duplicate rows are all counted, and a language with
        only empty texts is omitted.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")
        labelled = docs.select(
            col("lang").cast("string"), sanitise_text().alias("text")
        ).dropna()
        max_order_counts = map_batches(
            labelled,
            partial(_count_ngrams_by_language, order=order),
            "lang string, gram long, n long",
        )
        max_order_counts = max_order_counts.groupBy("lang", "gram").agg(
            F.sum("n").alias("n")
        )
        suffixes = [_suffix_key(length) for length in range(1, order + 2)]
        exploded = max_order_counts.withColumn("gram", explode(array(*suffixes)))
        counts = stored(exploded.groupBy("lang", "gram").agg(F.sum("n").alias("n")))

        language_rows = collect_bounded(
            counts.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
        languages = sorted(row.lang for row in language_rows)
        language_lookup = create_small_dataframe(
            docs.sparkSession, enumerate(languages), "index int, lang string"
        )
        table = counts.join(broadcast(language_lookup), "lang").select(
            col("index").alias("lang"), "gram", "n"
        )
        if counts.count() > max_grams:
            return cls(order, languages, table, None, max_grams)
        arrow_counts = counts.toArrow().sort_by("gram")
        by_language = {
            lang: arrow_counts.filter(pc.field("lang") == lang) for lang in languages
        }
        local_counts = {
            lang: (group["gram"].to_numpy(), group["n"].to_numpy())
            for lang, group in by_language.items()
        }
        return cls(order, languages, table, local_counts, max_grams)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its posterior probability ``score`` under equal priors, and its ``bits_per_byte``.

        Only ``text`` is read, without truncation. Ties are broken alphabetically. A text that is null or
        has no letters is labelled ``und`` with score 0, as is every text if the model is empty.
        All rows are returned, and existing columns with these names are overwritten.
        """
        valid_text = when(col("text").rlike(r"\p{L}"), sanitise_text())
        if self.counts is None:
            return self._predict_by_joins(docs, valid_text)
        broadcast_counts = docs.sparkSession.sparkContext.broadcast(self.counts)
        order, trees = self.order, {}

        def predict_batch(texts: pa.Array) -> pa.Array:
            if not trees:
                trees.update(
                    {
                        lang: ContextTree(*counts, order)
                        for lang, counts in broadcast_counts.value.items()
                    }
                )
            return _predict_languages(texts, trees, order)

        return with_struct_fields(
            docs,
            apply_arrow_udf(
                docs, predict_batch, f"struct<{_PREDICTION_SCHEMA}>", valid_text
            ),
        )

    def _predict_by_joins(self, docs: DataFrame, valid_text: Column) -> DataFrame:
        join_key = unused_column_name(docs)
        keyed_docs = stored(docs.withColumn(join_key, monotonically_increasing_id()))
        texts = keyed_docs.select(col(join_key).alias("row"), valid_text.alias("text"))
        predictions = materialise_with_cleanup(
            docs.sparkSession, partial(self._joined_verdicts, texts)
        )
        struct_col = unused_column_name(keyed_docs)
        keyed_predictions = predictions.select(
            col("row").alias(join_key), col("verdict").alias(struct_col)
        ).hint("merge")
        return with_struct_fields(
            keyed_docs.join(keyed_predictions, join_key), col(struct_col)
        ).drop(join_key, struct_col)

    def _joined_verdicts(self, texts: DataFrame) -> DataFrame:
        """Return the prediction for each ``row`` as ``verdict``.

        Code lengths are broadcast for the most frequent n-grams and joined for the rest.
        """
        query_grams = map_batches(
            texts,
            partial(_count_query_ngrams, order=self.order),
            "gram long, uses long",
        )
        query_grams = stored(
            query_grams.groupBy("gram").agg(F.sum("uses").alias("uses"))
        )
        code_lengths = stored(self._code_lengths(query_grams))
        freq_bucket = floor(log2("uses") * _LEVELS_PER_DOUBLING).alias("level")
        n_entries, broadcast_buckets = 0, []
        for bucket, n_grams in sorted(
            query_grams.groupBy(freq_bucket).count().collect(), reverse=True
        ):
            n_entries += n_grams * len(self.languages)
            if n_entries <= self.max_grams:
                broadcast_buckets.append(bucket)
        common = (
            code_lengths.filter(freq_bucket.isin(broadcast_buckets))
            .toArrow()
            .sort_by("gram")
        )
        bits = (
            common["bits"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.languages))
        )
        broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
            (common["gram"].to_numpy(), bits)
        )

        score_fn = partial(
            _score_common_ngrams, shared=broadcast_lookup, order=self.order
        )
        schema = (
            "row long, n long, bits array<double>, rare array<struct<gram:long,n:long>>"
        )
        common_scores = stored(map_batches(texts, score_fn, schema))
        rare_scores = skew_join(
            common_scores.select("row", inline("rare")),
            code_lengths.select("gram", "bits").hint("merge"),
            "gram",
        )
        rare_scores = rare_scores.withColumn(
            "bits", transform("bits", lambda x: x * col("n"))
        )
        partial_scores = common_scores.selectExpr(
            "row", "0L AS gram", "n", "bits"
        ).unionByName(rare_scores)
        sorted_scores = partial_scores.repartition("row").sortWithinPartitions(
            "row", "gram"
        )
        sum_fn = partial(_sum_code_lengths, languages=self.languages)
        return map_batches(
            sorted_scores, sum_fn, f"row long, verdict struct<{_PREDICTION_SCHEMA}>"
        )

    def _code_lengths(self, query_grams: DataFrame) -> DataFrame:
        """Add each ``gram``'s ``bits`` per language. Join-based equivalent of :meth:`ContextTree.code_lengths`."""
        backoff_gram = lit(None)
        for length in range(1, self.order + 1):
            backoff_gram = when(
                shiftright("gram", 8 * (length + 1)) == 1, _suffix_key(length)
            ).otherwise(backoff_gram)
        parent_counts = self.table.selectExpr(
            "lang", "gram AS shorter", "n AS in_parent"
        ).hint("merge")
        joined = skew_join(
            self.table.withColumn("shorter", backoff_gram.cast("long")),
            parent_counts,
            ["lang", "shorter"],
            "left",
        )
        contexts = joined.groupBy("lang", shiftright("gram", 8).alias("context")).agg(
            F.sum("n").alias("total"),
            count("*").alias("escapes"),
            F.sum("in_parent").alias("rules_out"),
        )
        contexts = stored(contexts)
        gram_counts = self.table.withColumnRenamed("gram", "entry")

        df = query_grams.withColumn(
            "lang", explode(sequence(lit(0), lit(len(self.languages) - 1)))
        )
        df = df.selectExpr(
            "*", "0D AS bits", "0L AS ruled_out", "0L AS n_ruled_out", "true AS open"
        )
        for length in range(self.order + 1, 0, -1):
            df = df.withColumns(
                {
                    "entry": _suffix_key(length),
                    "context": shiftright(_suffix_key(length), 8),
                }
            )
            for table, join_key, n_bytes in (
                (contexts, "context", length - 1),
                (gram_counts, "entry", length),
            ):
                df = skew_join(
                    df,
                    table.filter(shiftright(join_key, 8 * n_bytes) == 1),
                    ["lang", join_key],
                    "left",
                )
            df = df.selectExpr(
                "gram",
                "uses",
                "lang",
                "bits + IF(open AND total > 0, log2((total - ruled_out + escapes) / coalesce(n, escapes)), 0) AS bits",
                "coalesce(rules_out, 0) AS ruled_out",
                "coalesce(escapes, 0) AS n_ruled_out",
                "open AND n IS NULL AS open",
            )
        bits = expr("bits + IF(open, log2(256 - n_ruled_out), 0)").alias("bits")
        by_language = sort_array(collect_list(struct("lang", bits)))
        return df.groupBy("gram", "uses").agg(by_language["bits"].alias("bits"))


def _predict_languages(
    texts: pa.Array, trees: dict[str, ContextTree], order: int
) -> pa.StructArray:
    grams, offsets = _extract_ngrams(texts, order)
    encoded = pa.array(grams).dictionary_encode()
    unique_grams = encoded.dictionary.to_numpy()
    inverse_idx = encoded.indices.to_numpy()
    n_bytes = np.diff(offsets)
    is_scorable = (n_bytes > 0) & bool(trees)
    bits = np.zeros((max(len(trees), 1), len(texts)))
    for lang_bits, tree in zip(bits, trees.values(), strict=False):
        lang_bits[is_scorable] = np.add.reduceat(
            tree.code_lengths(unique_grams)[inverse_idx], offsets[:-1][is_scorable]
        )
    return _build_predictions(bits, n_bytes, list(trees))


def _build_predictions(
    bits: np.ndarray, n_bytes: np.ndarray, languages: list[str]
) -> pa.StructArray:
    """Build prediction structs from ``bits``, which has one row per language and one column per text."""
    is_scorable = (n_bytes > 0) & bool(languages)
    min_bits = bits.min(axis=0)
    columns = {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(
            np.where(is_scorable, bits.argmin(axis=0), len(languages))
        ),
        "score": is_scorable / np.exp2(min_bits - bits).sum(axis=0),
        "bits_per_byte": pa.array(min_bits / np.maximum(n_bytes, 1), mask=~is_scorable),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _score_common_ngrams(batches: Batches, shared: Broadcast, order: int) -> Batches:
    """For each text, sum the ``bits`` of the ``n`` n-grams found in the broadcast, and count the rest in ``rare``."""
    common_grams, code_lengths = shared.value
    for batch in filter(len, batches):
        grams, offsets = _extract_ngrams(batch["text"], order)
        rows = np.repeat(np.arange(len(batch)), np.diff(offsets))
        gram_idx = (
            pc.index_in(pa.array(grams), pa.array(common_grams))
            .fill_null(-1)
            .to_numpy()
        )
        is_common = gram_idx >= 0
        common_rows, gram_idx = rows[is_common], gram_idx[is_common]
        bits = np.array(
            [
                np.bincount(common_rows, lang_bits[gram_idx], len(batch))
                for lang_bits in code_lengths.T
            ],
            float,
        )
        rare = pa.table({"row": rows[~is_common], "gram": grams[~is_common]}).group_by(
            ["row", "gram"], use_threads=False
        )
        rare = rare.aggregate([([], "count_all")]).sort_by("row")
        rare_counts = pa.StructArray.from_arrays(
            [rare["gram"].to_numpy(), rare["count_all"].to_numpy()], ["gram", "n"]
        )
        row_bounds = np.arange(len(batch) + 1)
        yield pa.record_batch(
            {
                "row": batch["row"],
                "n": np.bincount(common_rows, minlength=len(batch)),
                "bits": arrays.to_list_array(bits.T.ravel(), row_bounds * len(bits)),
                "rare": arrays.to_list_array(
                    rare_counts, np.searchsorted(rare["row"].to_numpy(), row_bounds)
                ),
            }
        )


def _sum_code_lengths(batches: Batches, languages: list[str]) -> Batches:
    for batch in arrays.rebatch_by_key(batches, "row"):
        starts = arrays.run_offsets(batch["row"].to_numpy())[:-1]
        bits = np.add.reduceat(
            batch["bits"].flatten().to_numpy().reshape(-1, len(languages)), starts
        )
        predictions = _build_predictions(
            bits.T, np.add.reduceat(batch["n"].to_numpy(), starts), languages
        )
        yield pa.record_batch(
            {"row": batch["row"].take(starts), "verdict": predictions}
        )


def _count_query_ngrams(batches: Batches, order: int) -> Batches:
    for batch in batches:
        unique_grams, counts = pc.value_counts(
            _extract_ngrams(batch["text"], order)[0]
        ).flatten()
        yield pa.record_batch({"gram": unique_grams, "uses": counts})


def _count_ngrams_by_language(batches: Batches, order: int) -> Batches:
    for batch in batches:
        for lang in batch["lang"].unique():
            grams, _ = _extract_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            )
            unique_grams, counts = pc.value_counts(grams).flatten()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "gram": unique_grams,
                    "n": counts,
                }
            )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte, including its ``order`` preceding bytes, and the offsets delimiting each text."""
    data, offsets = arrays.to_byte_buffer(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    grams = _extract_suffixes(
        arrays.sliding_windows(padded, ">i8")[: len(data)], order + 1
    )
    for position in range(order):
        start_padding = int.from_bytes(
            bytes([_START_BYTE] * (order - position) + [0] * (position + 1))
        )
        grams[offsets[:-1][np.diff(offsets) > position] + position] |= start_padding
    return grams, offsets


def _suffix_key(length: int) -> Column:
    return col("gram") % 256**length + 256**length


def _extract_suffixes(grams: np.ndarray, length: int) -> np.ndarray:
    suffixes = grams & (256**length - 1)
    suffixes |= 256**length
    return suffixes


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's index in ``sorted_values``, and a mask of the queries that were found."""
    index = np.minimum(np.searchsorted(sorted_values, queries), len(sorted_values) - 1)
    return index, sorted_values[index] == queries
