"""Tests for quality metrics against a pure Python reference, and for line-level rules on sample lines."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from tabfit.llm.quality_rules import QualityRules
from tests.llm.made_up import EDGE_CASE_TEXTS, make_corpus, make_sentence
from tests.support import final_plan

# Synthetic lines mapped to the rule each one violates, or None if it passes.
LINES = {
    "A plain sentence.": None,
    'She asked, "why?"\r': None,
    "これは文です。": None,
    "As was shown before. [12]": None,
    "The pipe | is a sign that joins two programs, and | may appear twice in one long sentence.": None,
    "Their privacy policy is discussed at length here"
    + ", and at more length" * 10
    + ".": None,
    "  ": None,
    "Home | News | About us | Contact.": "navigation",
    "Shop > Shoes > Boots": "navigation",
    "» Read More...": "navigation",
    "This site USES COOKIES.": "boilerplate",
    "© 2031 Nobody Ltd.": "boilerplate",
    "a heading with no stop": "punctuation",
    "BUY!! THIS!! NOW!!": "punctuation",
}


def expected_metrics(text: str | None) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_metrics_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "A ", "c\n", "\n", " "], k=rng.randrange(90)))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ha " * 100_000,
        f"{make_sentence(rng, 50_000)}\n" * 2,
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    actual = (
        QualityRules()
        .apply(make_corpus(spark, rows, "kept", "n_words", "words", "_"))
        .collect()
    )
    assert [(row.doc_id, row.text, row.words) for row in actual] == [
        (*row, "mine") for row in rows
    ]
    for row in actual:
        assert expected_metrics(row.text).items() <= row.asDict().items()
        assert not (row.base_failed and row.kept)


def test_reports_first_violated_rule_for_each_line(spark):
    lines = make_corpus(spark, enumerate(LINES))
    assert (
        dict(lines.select("text", QualityRules().broken_rule(col("text"))).collect())
        == LINES
    )


def test_removes_failing_lines_and_rejects_documents_losing_over_half(spark):
    valid_line = make_sentence(Random(2), 60)
    texts = [
        "\n".join([valid_line, *LINES]),
        f"{valid_line}\n{'x' * len(valid_line)}",
        f"{valid_line}\nx{'x' * len(valid_line)}",
        valid_line,
    ]
    mixed, at_limit, over_limit, clean = (
        QualityRules().apply(make_corpus(spark, enumerate(texts))).collect()
    )
    assert mixed.clean_text == "\n".join(
        [valid_line, *(line for line, rule in LINES.items() if not rule)]
    )
    assert mixed.lost_chars == sum(len(line) for line, rule in LINES.items() if rule)
    assert (
        mixed.n_navigation_lines,
        mixed.n_boilerplate_lines,
        mixed.n_punctuation_lines,
    ) == (3, 2, 2)
    assert [row.kept for row in (mixed, at_limit, over_limit, clean)] == [
        True,
        True,
        False,
        True,
    ]
    assert clean.clean_text == valid_line


def test_accepts_empty_word_lists(spark):
    rules = QualityRules(navigation_labels=(), boilerplate_phrases=())
    assert (
        rules.apply(make_corpus(spark, [(1, "Home.\nAll rights reserved.")]))
        .first()
        .lost_chars
        == 0
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_rules_plan_has_no_python_udf_or_shuffle(spark, n_rows):
    result = QualityRules().apply(spark.range(n_rows).selectExpr("string(id) AS text"))
    assert result.count() == n_rows
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", final_plan(result.where("kept"))
    )
