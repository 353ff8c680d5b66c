"""Build single literal expressions from nested constants, such as a header's dates."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, map_from_arrays


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts to a literal of the given array or struct type."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def lookup_constant(
    key_column: str, mapping: Mapping[int, object], data_type: str
) -> Column:
    """Look up the bigint column ``key_column`` in ``mapping``, returning null for missing keys."""
    keys = typed_literal(list(mapping), "array<bigint>")
    values = typed_literal(list(mapping.values()), f"array<{data_type}>")
    return map_from_arrays(keys, values)[col(key_column)]
