"""Literals and let bindings for column expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array of numbers, strings or dicts from a single JSON literal, regardless of size."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it in a loop."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
