"""Score documents with a sparse rule ensemble (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Each decision path in a small random forest is a candidate rule over text statistics. A lasso logistic
regression selects a sparse subset, which is compiled into a single Spark expression, so scoring needs
neither a Python UDF nor a shuffle.
"""

import math
import operator
import re
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    broadcast,
    col,
    exp,
    explode,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    right,
    size,
    split,
    struct,
    when,
)

from tabfit.llm.quality_rules import SYMBOL_PATTERN, WORD_PATTERN, split_words
from tabfit.llm.steps import bounded_sample, let, sanitise_text, with_struct_fields
from tabfit.llm.storage import stored

_SPLIT_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Column) -> Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        n_trees: int = 16,
        max_depth: int = 4,
        penalty: float = 2e-4,
        seed: int = 0,
    ) -> "RuleEnsemble":
        """Train on a hash-based sample of at most ``max_examples`` documents that have a ``quality`` in ``labels``.

        ``quality`` is 1 for good or 0 for bad. Other values, nulls and any ``doc_id`` with conflicting
        labels are ignored; duplicate rows count once. Unless both classes are present, the model has no
        rules and predicts the smoothed positive rate, which is 0.5 if there are no examples.
        """
        examples = stored(_sample_training_examples(docs, labels, max_examples))
        label_counts = dict(examples.groupBy("label").count().collect())
        rules = (
            _fit_forest_rules(examples, n_trees, max_depth, seed)
            if len(label_counts) == 2
            else []
        )
        if not rules:
            return cls(
                math.log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)),
                {},
            )

        rule_matches = array(
            *(_matches_rule(rule, col("statistics")) for rule in rules)
        ).cast("array<tinyint>")
        pattern_counts = (
            examples.groupBy(rule_matches.alias("fired"), "label").count().coalesce(1)
        )
        # Disable standardisation so that every rule is penalised equally, however few documents it matches.
        lasso = LogisticRegression(
            elasticNetParam=1.0,
            regParam=penalty,
            standardization=False,
            weightCol="count",
            maxIter=60,
        )
        model = lasso.fit(
            stored(pattern_counts).withColumn("features", array_to_vector("fired"))
        )
        weights = zip(rules, model.coefficients.toArray().tolist(), strict=True)
        return cls(
            model.intercept, {rule: weight for rule, weight in weights if weight}
        )

    def score(self, text: Column) -> Column:
        """Return the probability of good quality, or 0 for a text with no words."""

        def compute_probability(statistics: Column) -> Column:
            terms = [
                when(_matches_rule(rule, statistics), weight).otherwise(0.0)
                for rule, weight in self.weights.items()
            ]
            log_odds = aggregate(
                array(lit(self.intercept), *terms),
                lit(0.0),
                lambda acc, term: acc + term,
            )
            return when(statistics["n_words"] > 0, 1 / (1 + exp(-log_odds))).otherwise(
                0.0
            )

        return let(compute_text_statistics(text), compute_probability)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add a document-level ``score`` and a ``predicted`` label: 1 if the score is at least 0.5, else 0.

        Only ``text`` is read; null, empty and blank texts score 0. All rows are returned, and
        existing columns with these names are overwritten.
        """

        def build_prediction(score: Column) -> Column:
            return struct(
                score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
            )

        return with_struct_fields(
            docs, let(self.score(sanitise_text()), build_prediction)
        )

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of the numeric features used by the rules. None depends on a language's vocabulary."""

    def parse_text(raw_text: Column) -> Column:
        return struct(
            length(raw_text).alias("n_chars"),
            split_words(raw_text).alias("words"),
            F.filter(
                split(raw_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ).alias("lines"),
            # Text is mostly lowercase letters and whitespace; stripping them makes repeated regex scans cheap.
            regexp_replace(raw_text, r"[\p{Ll}\p{Lo}\s]+", "").alias("marks"),
        )

    def compute_features(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        n_chars, n_words, n_lines = (
            greatest(n, lit(1)) for n in (parsed["n_chars"], size(words), size(lines))
        )

        def count_matches(pattern: str) -> Column:
            return regexp_count(parsed["marks"], lit(pattern))

        punctuated_lines = F.filter(
            lines, lambda line: right(line, lit(2)).rlike("[.!?。]")
        )
        features = {
            "n_words": size(words),
            "chars_per_word": parsed["n_chars"] / n_words,
            "words_per_line": size(words) / n_lines,
            "distinct_word_share": size(array_distinct(words)) / n_words,
            "echoed_word_share": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            )
            / n_words,
            "distinct_line_share": size(array_distinct(lines)) / n_lines,
            "closed_line_share": size(punctuated_lines) / n_lines,
            "capital_share": count_matches(r"\p{Lu}") / n_chars,
            "digit_share": count_matches(r"\p{N}") / n_chars,
            "symbols_per_word": count_matches(SYMBOL_PATTERN) / n_words,
            "exclamations_per_word": count_matches("[!?]") / n_words,
            "stops_per_word": count_matches("[.。]") / n_words,
        }
        return struct(
            *(value.cast("double").alias(name) for name, value in features.items())
        )

    return let(let(text, parse_text), compute_features)


def extract_tree_rules(debug_string: str, feature_names: list[str]) -> set[Rule]:
    """Parse the decision path to every tree node from a Spark ML debug string, keeping only the tightest bounds."""
    rules, path = set(), {}
    for indent, feature, comparison, threshold in _SPLIT_PATTERN.findall(debug_string):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = Condition(
            feature_names[int(feature)], comparison == ">", float(threshold)
        )
        tightest_bounds = {
            (condition.statistic, condition.above): condition
            for condition in path.values()
        }
        rules.add(tuple(sorted(tightest_bounds.values())))
    return rules


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` rows into one sorted partition, so training is reproducible for a given seed."""
    valid_labels = (
        labels.select("doc_id", "quality").dropna().filter(col("quality").isin(0, 1))
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    sampled_labels = bounded_sample(
        consistent_labels, "doc_id", consistent_labels.count(), max_examples
    )
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    examples = texts.select(
        "doc_id",
        "label",
        explode(array(compute_text_statistics(sanitise_text()))).alias("statistics"),
    )
    deduplicated = examples.groupBy("doc_id", "label").agg(
        F.max("statistics").alias("statistics")
    )
    return deduplicated.repartition(1).sortWithinPartitions("doc_id").drop("doc_id")


def _fit_forest_rules(
    examples: DataFrame, n_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    names = examples.schema["statistics"].dataType.names
    features = array_to_vector(array(*(col("statistics")[name] for name in names)))
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=256,
        minInstancesPerNode=2,
        seed=seed,
    )
    return sorted(
        extract_tree_rules(
            forest.fit(examples.withColumn("features", features)).toDebugString, names
        )
    )


def _matches_rule(rule: Rule, statistics: Column) -> Column:
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))
