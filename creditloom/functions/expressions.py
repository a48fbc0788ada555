"""Helpers for embedding literals and lookups in the query plan and controlling evaluation."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Build an array, map or struct literal from nested lists and dicts via one JSON string."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def lookup(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up a key in a small mapping using null-safe equality. Values may be columns."""
    result = F.lit(default)
    for candidate, value in mapping.items():
        result = F.when(key.eqNullSafe(candidate), value).otherwise(result)
    return result


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator. Use the result only as a top-level column.

    This stops the optimizer from inlining an expensive expression into every filter that uses it.
    """
    return F.explode(F.array(expr))
