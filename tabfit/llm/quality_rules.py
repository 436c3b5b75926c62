"""Clean documents line by line and reject those that lose too much text. Uses only Spark SQL, with no shuffle."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tabfit.llm.steps import let, sanitise_text, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 3

# Lines consisting only of one of these labels are treated as links or buttons.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Short lines containing one of these phrases are treated as legal notices or site boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "©",
)
RULES = ("navigation", "boilerplate", "punctuation")

# Terminal punctuation followed by at most two words, such as a footnote marker or a link.
_SENTENCE_END_PATTERN = r"""[.!?…。！？؟।]["'”’»)\]]*+(?:\s++\S++){0,2}\s*+\z"""
_PUNCTUATION_RUN_PATTERN = "[!?#*$%&|<>~=^]{2,}"
_MENU_SEPARATOR_PATTERN = r"[|•·›]|\s[>»/]\s"
_POSITION_BITS = 32


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality filters. Each line is counted under the first rule it violates.

    - navigation: the line is one of ``navigation_labels``, or a menu of three or more items averaging
      at most ``menu_item_words`` words.
    - boilerplate: the line has at most ``notice_chars`` characters and contains one of ``boilerplate_phrases``.
    - punctuation: the line lacks terminal punctuation, or has three or more punctuation runs and at
      least one per three words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 50
    menu_item_words: int = 4
    notice_chars: int = 200
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add quality metrics for the full ``text``, the cleaned text and pass/fail flags.

        - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (matches of ``SYMBOL_PATTERN``).
        - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
        - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
        - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` repeated.
        - ``kept``: not ``base_failed``, and cleaning removes at most ``max_lost_percent`` of the lines' characters.
        - ``clean_text``, ``lost_chars``, and ``n_<rule>_lines`` for each rule. Blank lines are preserved.

        Null text is treated as empty: its counts are 0 and it fails. A percentage exactly at its threshold passes.
        All rows are returned, and existing columns with these names are overwritten.
        """
        return with_struct_fields(
            docs,
            let(sanitise_text(), lambda text: let(self._measures(text), self._verdict)),
        )

    def broken_rule(self, line: Column) -> Column:
        """Return the name of the first rule the line violates, or null."""
        n_words = regexp_count(line, lit(WORD_PATTERN))
        is_menu = let(
            regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)),
            lambda n: (n >= 2) & (n_words - n <= self.menu_item_words * (n + 1)),
        )
        is_noisy = let(
            regexp_count(line, lit(_PUNCTUATION_RUN_PATTERN)),
            lambda n: (n >= 3) & (3 * n >= n_words),
        )
        is_label = line.rlike(
            rf"(?iu)\A[^\p{{L}}\p{{N}}]*+{_build_alternation_pattern(self.navigation_labels)}[^\p{{L}}\p{{N}}]*+\z"
        )
        is_boilerplate = (length(line) <= self.notice_chars) & line.rlike(
            f"(?iu){_build_alternation_pattern(self.boilerplate_phrases)}"
        )
        return (
            when(~line.rlike(WORD_PATTERN), lit(None))
            .when(is_label | is_menu, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(~line.rlike(_SENTENCE_END_PATTERN) | is_noisy, "punctuation")
        )

    def _measures(self, text: Column) -> Column:
        def compute_word_metrics(words: Column) -> Column:
            return struct(
                size(words).alias("n"),
                length(concat_ws("", words)).alias("chars"),
                count_repeat_words(words).alias("repeated"),
            ).cast("struct<n:long,chars:long,repeated:long>")

        def classify_line(line: Column) -> Column:
            return struct(line.alias("text"), self.broken_rule(line).alias("rule"))

        return struct(
            let(split_words(text), compute_word_metrics).alias("words"),
            regexp_count(text, lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            transform(split(text, "\n"), classify_line).alias("lines"),
        )

    def _verdict(self, metrics: Column) -> Column:
        words, lines = metrics["words"], metrics["lines"]
        base_failed = (words["n"] < self.min_words) | (
            100 * words["repeated"] > self.max_repeat_percent * words["n"]
        )
        non_blank_lines = F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN))
        n_dup_lines = let(
            non_blank_lines, lambda texts: size(texts) - size(array_distinct(texts))
        )
        lost_chars = _count_characters(
            F.filter(lines, lambda line: line["rule"].isNotNull())
        )

        def count_violations(rule: str) -> Column:
            return size(
                F.filter(lines["rule"], lambda violation: violation == rule)
            ).alias(f"n_{rule}_lines")

        return struct(
            words["n"].alias("n_words"),
            words["chars"].alias("word_chars"),
            metrics["n_symbols"].alias("n_symbols"),
            n_dup_lines.cast("long").alias("n_dup_lines"),
            words["repeated"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (
                ~base_failed
                & (100 * lost_chars <= self.max_lost_percent * _count_characters(lines))
            ).alias("kept"),
            array_join(
                F.filter(lines, lambda line: line["rule"].isNull())["text"], "\n"
            ).alias("clean_text"),
            lost_chars.alias("lost_chars"),
            *map(count_violations, RULES),
        )


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_repeat_words(words: Column) -> Column:
    """Count words covered by a repeated n-gram of size ``REPEAT_NGRAM_SIZE``. ``words`` must be cheap to evaluate.

    Candidate duplicates are found by sorting integers that pack each n-gram's hash and position. Only the
    candidates are then sorted by their text, so the count is exact and takes O(n log n) time on any input.
    """

    def encode_ngram(position: Column) -> Column:
        ngram = (get(words, position + offset) for offset in range(REPEAT_NGRAM_SIZE))
        return shiftleft(xxhash64(*ngram), _POSITION_BITS) + position

    def decode_ngram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, position + 1, REPEAT_NGRAM_SIZE)).alias(
                "run"
            ),
            position.alias("at"),
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_NGRAM_SIZE)),
        )
        return aggregate(gaps, lit(0), lambda acc, gap: acc + gap)

    ngrams = transform(sequence(lit(0), size(words) - REPEAT_NGRAM_SIZE), encode_ngram)
    candidates = _find_duplicates(
        ngrams, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    duplicates = _find_duplicates(
        transform(candidates, decode_ngram), lambda candidate: candidate["run"]
    )
    return when(
        size(words) > REPEAT_NGRAM_SIZE,
        let(sort_array(duplicates["at"]), count_covered_words),
    ).otherwise(0)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items whose key occurs more than once. Items must sort by their key first."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), filter_duplicates)


def _count_characters(lines: Column) -> Column:
    return length(concat_ws("", lines["text"])).cast("long")


def _build_alternation_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"
