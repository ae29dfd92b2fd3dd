"""Expressions that keep query plans small and avoid repeating expensive computations."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    The optimizer inlines a plain projection into every filter that references it, which would parse a payload
    or a URL several times. Wrapping ``expr`` in a generator prevents this inlining.
    """
    return explode(array(expr))


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Encode a large list or map as a single literal instead of one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)
