"""Encode claim attributes as numeric features for model training and scoring."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import starmap, zip_longest
from typing import Literal

from pyspark.ml import Transformer
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, expr

from tabfit import claims
from tabfit.functions import sql_text
from tabfit.functions.values import finite_sql
from tabfit.operators.frames import create_small_dataframe
from tabfit.operators.vocabulary import get_most_frequent_codes, count_codes

# Replaces null and non-finite numeric values. It sorts below all others, so a tree can split it off.
MISSING_VALUE_SENTINEL = -1e30
# Maximum number of codes collected per feature when a learner derives its bin count from the data.
MAX_CODES = 4_096
# Number of bits in a long, excluding the sign bit.
_PACKED_BITS = 63


class CardinalityError(ValueError):
    """A categorical feature has more codes than the learner has bins."""


@dataclass(frozen=True)
class FeatureSpace:
    """Feature columns in vector order, and each categorical column's vocabulary in index order.

    A vocabulary holds at most one code per bin, so encoding is a plain projection that also works on
    streams. Unseen codes map to ``unknown_index``, which defaults to the index of the most frequent
    code. A ``pooled`` space instead maps unseen codes and nulls to one extra trailing index, and
    accepts claims with missing values.
    """

    columns: list[str]
    codes: dict[str, list[str]]
    pooled: bool = False
    unknown_index: int = 0

    @classmethod
    def learn(
        cls,
        dfs: Sequence[DataFrame],
        columns: Sequence[str] | None = None,
        max_bins: int = claims.MAX_BINS,
        overflow: Literal["refuse", "drop", "pool"] = "refuse",
        one_scan: bool = False,
    ) -> "FeatureSpace":
        """Build a feature space, indexing codes by their frequency across all the DataFrames.

        ``overflow`` controls what happens when a column has more codes than bins: ``refuse`` raises an
        error, ``drop`` excludes the column, and ``pool`` groups each column's rare codes under one index.
        """
        columns = claims.features(dfs[0].columns) if columns is None else list(columns)
        if not columns:
            raise ValueError("there are no feature columns")
        categorical_cols = claims.get_categorical_columns(columns)
        codes = get_most_frequent_codes(
            count_codes(dfs, categorical_cols, one_scan), categorical_cols, max_bins + 1
        )
        high_cardinality_cols = [
            column for column in categorical_cols if len(codes[column]) > max_bins
        ]
        if high_cardinality_cols and overflow == "refuse":
            raise CardinalityError(
                f"more than {max_bins} codes in {', '.join(high_cardinality_cols)}: exclude them or add bins"
            )
        pooled = overflow == "pool"
        max_vocab_size = max_bins - 1 if pooled else max_bins
        space = cls(
            columns,
            {column: vocab[:max_vocab_size] for column, vocab in codes.items()},
            pooled,
        )
        return (
            space.only(set(columns) - set(high_cardinality_cols))
            if overflow == "drop"
            else space
        )

    @classmethod
    def from_json(cls, text: str) -> "FeatureSpace":
        return cls(**json.loads(text))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @property
    def names(self) -> list[str]:
        return [claims.feature_name(column) for column in self.columns]

    def only(self, columns: Iterable[str]) -> "FeatureSpace":
        """Return a feature space restricted to ``columns``, preserving the existing column order."""
        selected = set(columns)
        codes = {
            column: codes for column, codes in self.codes.items() if column in selected
        }
        return replace(
            self,
            columns=[column for column in self.columns if column in selected],
            codes=codes,
        )

    def n_indexes(self, column: str) -> int:
        """Return the number of distinct indexes for a categorical column."""
        return len(self.codes[column]) + self.pooled

    def most_indexes(self) -> int:
        """Return the largest index count of any column, which is the minimum number of bins required."""
        return max([1, *map(self.n_indexes, self.codes)])

    def values(self) -> Column:
        """Encode the features as an array of doubles. A claim is valid model input if and only if all are finite."""
        return expr(sql_text.array(map(self._value_sql, self.columns), "DOUBLE"))

    def packed_values(self) -> dict[str, Column]:
        """Return :meth:`values` as named columns with the same sort order, bit-packing the category indexes."""

        def build_field_sql(column: str, shift: int) -> str:
            if column not in self.codes:
                return self._value_sql(column)
            return f"shiftleft({self._packed_index_sql(column)}, {shift})"

        return {
            name: expr(" | ".join(starmap(build_field_sql, shifts.items())))
            for name, shifts in self._packing().items()
        }

    def unpacked_values(self) -> Column:
        """Reconstruct :meth:`values` from the columns of :meth:`packed_values`."""

        def build_unpack_sql(name: str, column: str, shift: int) -> str:
            if column not in self.codes:
                return name
            nan_sentinel = self._gap_mark(column)
            field = (
                f"(shiftright({name}, {shift}) & {2 ** nan_sentinel.bit_length() - 1}L)"
            )
            return f"if({field} = {nan_sentinel}L, double('NaN'), {field} - 1D)"

        values = (
            build_unpack_sql(name, *entry)
            for name, shifts in self._packing().items()
            for entry in shifts.items()
        )
        return expr(sql_text.array(values, "DOUBLE"))

    def unknown_columns(self) -> Column:
        """Return the names of the categorical columns in which a claim has a non-null, unseen code."""
        names = (
            f"if(NOT array_contains({sql_text.texts(codes)}, {sql_text.name(column)}), {sql_text.text(column)}, NULL)"
            for column, codes in self.codes.items()
        )
        return array_compact(expr(sql_text.array(names, "STRING")))

    def vector_metadata(self) -> dict:
        """Build the ML attribute metadata that tells Spark's tree learners to treat category indexes as unordered."""
        attrs = {}
        for slot, (column, name) in enumerate(
            zip(self.columns, self.names, strict=True)
        ):
            if self.codes.get(column):
                attrs.setdefault("nominal", []).append(
                    {"idx": slot, "name": name, "num_vals": self.n_indexes(column)}
                )
            else:
                attrs.setdefault("numeric", []).append({"idx": slot, "name": name})
        return {"ml_attr": {"num_attrs": len(self.columns), "attrs": attrs}}

    def stages(self, spark: SparkSession) -> list[Transformer]:
        """Build the Spark ML pipeline stages for this encoding. They fail on nulls and unseen codes."""
        if self.pooled:
            raise ValueError("Spark ML has no stages that pool codes")
        assembler = VectorAssembler(inputCols=self.names, outputCol="features")
        if not self.codes:
            return [assembler]
        # StringIndexer orders by frequency, so repeat each code once more than the next to preserve index order.
        repeated_codes = (
            [code for i, code in enumerate(codes) for _ in codes[i:]]
            for codes in self.codes.values()
        )
        sample_df = create_small_dataframe(
            spark, zip_longest(*repeated_codes), claims.build_schema(self.codes).toDDL()
        )
        indexer = StringIndexer(
            inputCols=list(self.codes),
            outputCols=list(map(claims.feature_name, self.codes)),
        )
        return [indexer.fit(sample_df), assembler]

    def _packing(self) -> dict[str, dict[str, int]]:
        """Map each packed column to its features and their bit offsets. Each numeric feature gets its own column."""
        packed, free_bits = [], 0
        for column in self.columns:
            bit_width = (
                self._gap_mark(column).bit_length()
                if column in self.codes
                else _PACKED_BITS
            )
            if bit_width > free_bits:
                packed.append({})
                free_bits = _PACKED_BITS
            free_bits -= bit_width
            packed[-1][column] = free_bits
        return {f"packed_{i}": shifts for i, shifts in enumerate(packed)}

    def _gap_mark(self, column: str) -> int:
        """Return a column's packed NaN sentinel. Packed indexes are offset by 1, as unseen codes may map to -1."""
        return max(self.n_indexes(column), self.unknown_index + 1) + 1

    def _packed_index_sql(self, column: str) -> str:
        """Build SQL for the category index plus 1, or the NaN sentinel, without casting to double."""
        if self.pooled:
            return f"pmod({sql_text.position(column, self.codes[column])} - 1L, {self.n_indexes(column)}L) + 1L"
        position = f"array_position({sql_text.texts(self.codes[column])}, {sql_text.name(column)})"
        return f"greatest(coalesce({position}, {self._gap_mark(column)}L), {self.unknown_index + 1}L)"

    def _value_sql(self, column: str) -> str:
        return self._pooled_sql(column) if self.pooled else self._plain_sql(column)

    def _plain_sql(self, column: str) -> str:
        if column not in self.codes:
            return f"coalesce(double({sql_text.name(column)}), double('NaN'))"
        index = f"array_position({sql_text.texts(self.codes[column])}, {sql_text.name(column)}) - 1D"
        return f"greatest(coalesce({index}, double('NaN')), {self.unknown_index}D)"

    def _pooled_sql(self, column: str) -> str:
        if column not in self.codes:
            return f"if({finite_sql(column)}, double({sql_text.name(column)}), {sql_text.number(MISSING_VALUE_SENTINEL)})"
        return f"pmod({sql_text.position(column, self.codes[column])} - 1D, {self.n_indexes(column)}D)"
