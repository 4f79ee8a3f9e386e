"""Expressions that parse numbers and missing-value markers from raw text fields."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    conv,
    left,
    length,
    lower,
    regexp_extract,
    when,
)

DECIMAL_PATTERN = r"[-+]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][-+]?[0-9]+)?"


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, if present, without trimming anything else."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def has_missing_marker(text: Column) -> Column:
    """Check whether the text contains `na`, ignoring case, as in exported ids like `emailNaN`."""
    return lower(text).contains("na")


def parse_numeric_id(identifier: Column, prefix: str) -> Column:
    """Parse and truncate the number after `prefix` (`card1e+05` is 100000); null if absent."""
    number = regexp_extract(
        identifier, rf"^{re.escape(prefix)}({DECIMAL_PATTERN})\z", 1
    )
    return coalesce(number.try_cast("long"), number.try_cast("double").try_cast("long"))


def port_number(port: Column) -> Column:
    """Parse a decimal or `0x` hexadecimal port as an integer, returning null if it is neither."""
    hex_digits = regexp_extract(port, r"^0x0*([0-9a-fA-F]{1,15})\z", 1)
    digits = when(port.rlike(r"^[0-9]+\z"), port).otherwise(conv(hex_digits, 16, 10))
    return digits.try_cast("long")
