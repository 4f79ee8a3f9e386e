"""Line-level validation of CSV exports. Malformed lines are rejected rather than partially loaded.

The parsers take (`line_id`, `file_path`, `line`) rows. They return every data line with its
typed fields and a rejection `reason`, which is null if the line is valid.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_csv,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
    size,
    split,
    trim,
    when,
)

from tripline.functions.text import DECIMAL_PATTERN, strip_carriage_return
from tripline.operators.lookups import lookup_join
from tripline.runtime import materialize
from tripline.sources.schemas import (
    FLOW_FIELDS,
    SENSOR_FIELDS,
    SIGNALS,
    TRANSACTION_FIELDS,
    to_ddl,
)


@dataclass(frozen=True)
class CsvLayout:
    """An unquoted, comma-separated format. Empty fields and the `missing` token are null."""

    fields: dict[str, str]
    time_format: str
    missing: str = ""


TRANSACTION_CSV = CsvLayout(TRANSACTION_FIELDS, "yyyy-MM-dd HH:mm:ss", missing="NA")
SENSOR_CSV = CsvLayout(SENSOR_FIELDS, "dd/MM/yyyy h:mm:ss a")
FLOW_CSV = CsvLayout(FLOW_FIELDS, "yyyy/MM/dd HH:mm:ss.SSSSSS")

SENSOR_HEADER = ",".join(["Timestamp", *map(str.upper, SIGNALS), "Normal/Attack"])
CAPTURE_SUFFIX = ".binetflow"

# Spark's CSV parser is more lenient than the export format: it also accepts `NaN`, `1f` and `true`.
STRICT_PATTERNS = {"double": DECIMAL_PATTERN, "boolean": "TRUE|FALSE"}


def _drop_empty_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line", strip_carriage_return(col("line"))).filter(
        "line != ''"
    )


def _skip_first_line(lines: DataFrame) -> DataFrame:
    """Drop each file's first line and all empty lines, and strip line endings."""
    first_line_ids = (
        lines.groupBy("file_path")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id")
    )
    return _drop_empty_lines(
        lookup_join(lines, first_line_ids, ["line_id"], "left_anti")
    )


def _parse(
    lines: DataFrame, layout: CsvLayout, csv_text: Column, file_error: Column
) -> DataFrame:
    num_fields = len(layout.fields)
    options = {
        "quote": "",
        "nullValue": layout.missing,
        "timestampNTZFormat": layout.time_format,
    }
    record = when(
        size("raw") == num_fields, from_csv(csv_text, to_ddl(layout.fields), options)
    )
    checks = [
        f"WHEN size(raw) != {num_fields} THEN size(raw) || ' fields instead of {num_fields}'"
    ]
    for index, (name, data_type) in enumerate(layout.fields.items()):
        if data_type != "string":
            is_malformed = f"record.`{name}` IS NULL"
            if data_type in STRICT_PATTERNS:
                is_malformed += (
                    f" OR raw[{index}] NOT RLIKE '^(?:{STRICT_PATTERNS[data_type]})$'"
                )
            is_present = f"raw[{index}] NOT IN ('', '{layout.missing}')"
            checks.append(
                f"WHEN {is_present} AND ({is_malformed}) THEN 'unreadable {name}'"
            )
    reason = coalesce(file_error, expr(f"CASE {' '.join(checks)} END"))
    # Add `reason` last: Spark would otherwise infer a constraint for every subset of fields.
    return materialize(
        lines.withColumn("raw", split("line", ","))
        .withColumn("record", record)
        .select(*lines.columns, "record.*", reason.alias("reason"))
    )


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Parse payment exports: a header followed by one transaction per line."""
    return _parse(_skip_first_line(lines), TRANSACTION_CSV, col("line"), lit(None))


def parse_payment_lines(lines: DataFrame) -> DataFrame:
    """Parse every non-empty line as a payment. A header line, if present, is rejected."""
    return _parse(_drop_empty_lines(lines), TRANSACTION_CSV, col("line"), lit(None))


def parse_recordings(lines: DataFrame) -> DataFrame:
    """Parse sensor recordings: a preamble line, a header, then readings with padded timestamps.

    A header that does not list the expected columns in order is rejected, with all lines after it.
    """
    body = _skip_first_line(lines)
    header = trim(regexp_replace(min_by("line", "line_id"), " *, *", ","))
    file_headers = body.groupBy("file_path").agg(
        F.min("line_id").alias("header_id"),
        (header == SENSOR_HEADER).alias("known_header"),
    )
    with_header_status = lookup_join(body, file_headers, ["file_path"])
    readings = with_header_status.filter("line_id > header_id OR NOT known_header")
    trimmed_line = regexp_replace("line", "^ *([^,]*?) *,", "$1,")
    file_error = when(~col("known_header"), "unexpected columns in the header")
    return _parse(readings, SENSOR_CSV, trimmed_line, file_error).drop(
        "header_id", "known_header"
    )


def extract_capture_scenario(file_path: Column) -> Column:
    """Extract the scenario number from the name of a capture file's parent directory."""
    return regexp_extract(file_path, r"(?:^|/)([0-9]+)/[^/]*\z", 1).try_cast("int")


def parse_captures(lines: DataFrame) -> DataFrame:
    """Parse flow captures and add their `scenario`, ignoring other files such as notes and backups."""
    captures = _skip_first_line(lines.filter(col("file_path").endswith(CAPTURE_SUFFIX)))
    captures = captures.withColumn(
        "scenario", extract_capture_scenario(col("file_path"))
    )
    file_error = when(col("scenario").isNull(), "the folder is not a scenario number")
    return _parse(captures, FLOW_CSV, col("line"), file_error)


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return parsed.filter(col("reason").isNull()).drop("reason", "line")


def rejected(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the lines that failed validation, with their file, reason and any `extra_columns`."""
    invalid_lines = parsed.filter(col("reason").isNotNull())
    return invalid_lines.select(
        "file_path", "line_id", "reason", "line", *extra_columns
    )
