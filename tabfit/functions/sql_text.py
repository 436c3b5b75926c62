"""Names and values as SQL text.

An expression over a hundred columns, or a thousand tree nodes, is built as one string: that is one
call into the JVM, where the Column API needs several for every operand.
"""

import math
import re
from collections.abc import Iterable

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ ]*")


def name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal that no quoting or variable-substitution setting can alter."""
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def number(value: float) -> str:
    """A double literal that reads back as exactly ``value``."""
    value = float(value)
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"


def array(elements: Iterable[str], element_type: str) -> str:
    """An array of expressions that keeps its type when it is empty."""
    listed = ", ".join(elements)
    return f"array({listed})" if listed else f"CAST(array() AS ARRAY<{element_type}>)"


def texts(values: Iterable[str]) -> str:
    return array(map(text, values), "STRING")


def numbers(values: Iterable[float]) -> str:
    return array(map(number, values), "DOUBLE")


def position(column: str, codes: Iterable[str]) -> str:
    """The place of the column's value among ``codes``, from 1; 0 for any other value and for null."""
    return f"coalesce(array_position({texts(codes)}, {name(column)}), 0L)"
