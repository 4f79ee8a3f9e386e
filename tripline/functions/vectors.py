"""Feature vectors held as `array<double>` columns."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    coalesce,
    concat,
    expr,
    from_json,
    least,
    lit,
)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, passing it to the JVM in a single call regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def assemble_vector(columns: Iterable[str]) -> Column:
    """Assemble the given numeric or boolean columns into a feature vector."""
    return expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})")


def one_hot_encode(value: Column, categories: Sequence[str]) -> Column:
    """One-hot encode `value` over `categories`. Null and unknown values encode as all zeros."""
    position = coalesce(
        array_position(constant_array(categories, "string"), value), lit(0)
    )
    position = position.cast("int")
    return concat(
        array_repeat(lit(0.0), position - 1),
        array_repeat(lit(1.0), least(position, lit(1))),
        array_repeat(lit(0.0), len(categories) - position),
    )


def aggregate_elementwise(agg_func: str, vector_col: str, size: int) -> Column:
    """Apply the named SQL aggregate, such as `avg`, element-wise to a vector column."""
    return expr(
        f"array({', '.join(f'{agg_func}(`{vector_col}`[{i}])' for i in range(size))})"
    )


def apply_mask(vector: Column, mask: Column) -> Column:
    """Select the elements of `vector` where the boolean array `mask` is true."""
    return F.filter(vector, lambda _, index: mask[index])
