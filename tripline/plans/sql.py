"""Shared fragments of the DuckDB reference queries, which compute expected results without Spark.

Each domain has an `sql` module with one query constant per job. Tests compare each job to its query.
"""

RATES = """
    coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""


def confusion_counts_sql(actual: str, predicted: str) -> str:
    """Build SQL for the confusion matrix counts of the `actual` and `predicted` conditions."""
    return f"""
        count(*) FILTER (({actual}) AND ({predicted})) AS tp,
        count(*) FILTER (NOT ({actual}) AND ({predicted})) AS fp,
        count(*) FILTER (({actual}) AND NOT ({predicted})) AS fn,
        count(*) FILTER (NOT ({actual}) AND NOT ({predicted})) AS tn
    """


def snap_to_zero_sql(expr: str) -> str:
    """Build SQL that replaces near-zero floating-point noise in `expr` with 0."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def lines_after_header_sql(table: str) -> str:
    """Build SQL that splits lines on commas into `fields`, skipping file headers and empty lines."""
    return rf"""
        SELECT line_id, file_path, string_split(regexp_replace(line, '\r$', ''), ',') AS fields
        FROM {table}
        QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_id) > 1 AND fields <> ['']
    """


def parse_lines_sql(
    lines_sql: str, schema: dict[str, str], time_format: str, null_value: str = ""
) -> str:
    """Build SQL that parses `fields` into columns, dropping lines that do not match `schema`."""
    columns = []
    checks = [f"len(fields) = {len(schema)}"]
    for index, (name, data_type) in enumerate(schema.items(), start=1):
        raw_expr = f"nullif(nullif(fields[{index}], ''), '{null_value}')"
        parsed_expr = {
            "string": raw_expr,
            "timestamp_ntz": f"try_strptime(trim({raw_expr}), '{time_format}')",
            "boolean": f"CASE {raw_expr} WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END",
        }.get(
            data_type,
            f"CASE WHEN {raw_expr} NOT LIKE '%x%' THEN try_cast({raw_expr} AS {data_type}) END",
        )
        columns.append(f'{parsed_expr} AS "{name}"')
        checks.append(f"({raw_expr} IS NULL OR {parsed_expr} IS NOT NULL)")
    is_valid = " AND ".join(checks)
    return f"SELECT line_id, file_path, {', '.join(columns)} FROM ({lines_sql}) WHERE {is_valid}"
