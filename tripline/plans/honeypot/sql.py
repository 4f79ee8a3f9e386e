"""DuckDB SQL for the honeypot jobs with exact results."""

_ADDRESSES = r"""
    SELECT line_id, regexp_replace(line, '\r$', '') AS address
    FROM source_ip_lines WHERE address <> ''
"""

SOURCE_IP_EXTRACT = """
    SELECT row_number() OVER (ORDER BY ts, src_addr) - 1 AS "position", ts, src_addr
    FROM honeypot_sessions WHERE src_addr <> ''
"""

TOP_SOURCES = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, address)::INT AS rank, address,
           count(*) AS occurrences, sum(count(*)) OVER ()::BIGINT AS total,
           count(*) OVER () AS distinct_addresses
    FROM ({_ADDRESSES}) GROUP BY address QUALIFY rank <= 10
"""

SOURCE_OVERLAP = f"""
    SELECT count(*) FILTER (early) AS train_lines, count(*) FILTER (NOT early) AS test_lines,
           count(DISTINCT address) FILTER (early) AS train_keys,
           count(DISTINCT address) FILTER (NOT early) AS test_keys,
           train_keys + test_keys - count(DISTINCT address) AS returning_keys,
           count(DISTINCT address) - train_keys AS new_keys
    FROM (
        SELECT address, row_number() OVER (ORDER BY line_id) <= count(*) OVER () // 2 AS early
        FROM ({_ADDRESSES})
    )
"""
