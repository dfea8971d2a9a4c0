"""Helpers for building SQL expressions.

Expressions over many columns or fitted values are built as SQL strings: Spark parses the string in
one call, while the Column API makes several calls into the JVM for every operator.
"""

import json
import math
import re
from collections.abc import Iterable, Mapping

import numpy as np


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """Format a Python or NumPy value as a SQL literal; sequences become arrays and mappings become maps."""
    if isinstance(value, np.ndarray | np.generic):
        value = value.tolist()
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, str):
        # Spark substitutes ${...} in SQL text, so dollar signs are escaped along with quotes.
        return (
            "'"
            + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, Mapping):
        return f"map({', '.join(literal(part) for entry in value.items() for part in entry)})"
    return array(map(literal, value))


def typed_literal(value, sql_type: str) -> str:
    """Format nested lists and dictionaries as a typed SQL constant that stays a single plan node at any size."""
    return f"from_json({literal(json.dumps(value))}, {literal(sql_type)})"


def array(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def wide_array(elements: Iterable[str], trailing_arrays: Iterable[str] = ()) -> str:
    """Build an array of many computed doubles, concatenated with `trailing_arrays`.

    Whole-stage code generation would emit a single method, too large for the JVM to compile, and run about
    six times slower. The no-op lambda makes Spark split this projection into many small methods.
    """
    return f"concat({', '.join([array(elements), *trailing_arrays, 'filter(array(0D), x -> false)'])})"


def double_array(columns: Iterable[str]) -> str:
    """Combine the named columns into one array of doubles."""
    return array(f"double({quote_identifier(name)})" for name in columns)


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({expr}) < double('inf'), {expr}, NULL)"


def anchor_pattern(pattern: str) -> str:
    """Anchor a regular expression to match the entire string; `$` would allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def present(expr: str) -> str:
    """Replace missing-value markers (the empty string and `NA`) with null."""
    return f"IF({expr} IN ('', 'NA'), NULL, {expr})"
