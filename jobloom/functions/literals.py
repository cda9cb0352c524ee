"""Literals that are too large to build element by element."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from JSON, avoiding the per-element JVM calls that ``lit`` would make."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
