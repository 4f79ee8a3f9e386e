"""Expressions that encode outcomes, capture labels and scores as integer classes."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Label prefixes for flows from infected hosts and from known clean hosts.
INFECTED_PREFIX = "flow=From-Botnet"
NORMAL_PREFIX = "flow=From-Normal"

NORMAL, INFECTED, BACKGROUND = 0, 1, 2


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def threshold_flag(
    score: Column, threshold: Column | float, inclusive: bool = False
) -> Column:
    """Return 1 if the score exceeds the threshold (or equals it, when `inclusive`), else 0."""
    return flag(score >= threshold if inclusive else score > threshold)


def flow_class(label: Column) -> Column:
    """Classify a flow as INFECTED or NORMAL by its source label, defaulting to BACKGROUND."""
    return (
        when(label.startswith(INFECTED_PREFIX), INFECTED)
        .when(label.startswith(NORMAL_PREFIX), NORMAL)
        .otherwise(BACKGROUND)
    )
