"""DuckDB SQL for the botnet jobs that do not train a model."""

from tripline.plans.sql import (
    RATES,
    confusion_counts_sql,
    lines_after_header_sql,
    parse_lines_sql,
)
from tripline.sources.schemas import FLOW_FIELDS

_FLOW_CLASS = """
    CASE WHEN starts_with(label, 'flow=From-Botnet') THEN 1
         WHEN starts_with(label, 'flow=From-Normal') THEN 0 ELSE 2 END
"""


def _labelled_flows_sql(required_cols: str) -> str:
    not_null_predicate = " AND ".join(
        f"{name} IS NOT NULL" for name in required_cols.split()
    )
    return f"SELECT *, {_FLOW_CLASS} AS infected FROM netflows WHERE infected < 2 AND {not_null_predicate}"


def _percentile_bin_sql(column: str, group: str = "") -> str:
    """Build a SQL expression for the zero-based quintile bin of `column`.

    A value exceeds the cut point at rank r if and only if more than r values are smaller.
    """
    num_smaller = f"rank() OVER ({group} ORDER BY {column}) - 1"
    group_size = f"count(*) OVER ({group})"
    return " + ".join(
        f"({num_smaller} > {i} * {group_size} // 5)::INT" for i in range(1, 5)
    )


_CONNECTIONS = _labelled_flows_sql("srcaddr dstaddr sport dport")
_PARSED_FLOWS = parse_lines_sql(
    lines_after_header_sql("netflow_csv_lines"), FLOW_FIELDS, "%Y/%m/%d %H:%M:%S.%f"
)

NETFLOW_LOAD = f"""
    SELECT line_id, string_split(file_path, '/')[-2]::INT AS scenario,
           * EXCLUDE (line_id, file_path), {_FLOW_CLASS} AS flow_class
    FROM ({_PARSED_FLOWS}) WHERE ends_with(file_path, '.binetflow')
"""

NESTED_COUNTS = f"""
    SELECT scenario, pairing, address, port, count(*) AS flows,
           sum(count(*)) OVER (PARTITION BY scenario, pairing, address)::BIGINT AS address_flows
    FROM (
        SELECT scenario, 'src_dport' AS pairing, srcaddr AS address, dport AS port
        FROM ({_CONNECTIONS})
        UNION ALL SELECT scenario, 'dst_sport', dstaddr, sport FROM ({_CONNECTIONS})
    )
    GROUP BY scenario, pairing, address, port
"""

FLOW_COUNT_FEATURES = f"""
    SELECT flow_id, scenario, srcaddr,
           count(*) OVER (PARTITION BY scenario, srcaddr) AS nr_src,
           count(*) OVER (PARTITION BY scenario, dstaddr) AS nr_dst,
           count(*) OVER (PARTITION BY scenario, dstaddr, sport) AS nr_sport,
           count(*) OVER (PARTITION BY scenario, srcaddr, dport) AS nr_dport, infected
    FROM ({_CONNECTIONS})
"""

HOST_ROLLUP = f"""
    SELECT scenario, srcaddr, count(*) AS flows, count(*) FILTER (infected = 1) AS infected_flows,
           count(*) FILTER (dport = '25') AS flagged_flows,
           (infected_flows > 0)::INT AS infected, (flagged_flows > 0)::INT AS flagged
    FROM ({_CONNECTIONS}) GROUP BY scenario, srcaddr
"""

SCENARIO_RESULTS_REFRESH = f"""
    WITH judged AS (
        SELECT scenario, srcaddr, infected = 1 AS truth,
               if(scenario = max(scenario) OVER (), 2, 1) AS run,
               dport = '25' OR (run = 2 AND dport = '6697') AS said
        FROM ({_CONNECTIONS})
    ), levels AS (
        SELECT 'flow' AS level, scenario, run, truth, said FROM judged
        UNION ALL
        SELECT 'host', scenario, run, max(truth) OVER host, max(said) OVER host FROM judged
        WINDOW host AS (PARTITION BY scenario, srcaddr)
    )
    SELECT *, {RATES}
    FROM (SELECT level, scenario, run, {confusion_counts_sql("truth", "said")} FROM levels GROUP BY ALL)
"""

CURVE_AREAS = f"""
    WITH points AS (
        SELECT DISTINCT scenario, srcbytes / totbytes AS score,
               sum(infected) OVER falling AS tp, sum(1 - infected) OVER falling AS fp
        FROM ({_labelled_flows_sql("srcbytes")}) WHERE totbytes > 0
        WINDOW falling AS (PARTITION BY scenario ORDER BY srcbytes / totbytes DESC)
    ), steps AS (
        SELECT *, lag(tp, 1, 0) OVER falling AS last_tp, lag(fp, 1, 0) OVER falling AS last_fp,
               lag(tp / (tp + fp), 1, 1) OVER falling AS last_precision
        FROM points WINDOW falling AS (PARTITION BY scenario ORDER BY score DESC)
    )
    SELECT scenario, max(tp)::BIGINT AS positives, max(fp)::BIGINT AS negatives,
           sum((fp - last_fp) * (tp + last_tp) / 2) / nullif(positives * negatives, 0) AS roc_auc,
           sum((tp - last_tp) * (tp / (tp + fp) + last_precision) / 2)
           / if(positives * negatives > 0, positives, NULL) AS pr_area
    FROM steps GROUP BY scenario
"""

FLOW_DISTINCT_COUNTS = " UNION ALL ".join(f"""
    SELECT scenario, '{name}' AS feature, count(DISTINCT {name}) AS distinct_values,
           count(*) - count({name}) AS missing
    FROM netflows GROUP BY scenario
    """ for name in FLOW_FIELDS if name not in ("starttime", "stos", "dtos", "label"))

PERCENTILE_BINS = """
    WITH measured AS (
        SELECT feature, value
        FROM (SELECT COLUMNS('dur|totpkts|totbytes|srcbytes')::DOUBLE FROM netflows)
        UNPIVOT (value FOR feature IN (dur, totpkts, totbytes, srcbytes))
    ), bins AS (
        SELECT feature, bin::INT AS bin, sorted[(bin + 1) * len(sorted) // 5 + 1] AS upper_cut,
               if(bin > 0, sorted[bin * len(sorted) // 5 + 1], NULL) AS lower_cut
        FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM measured GROUP BY feature),
             range(5) AS numbers(bin)
    )
    SELECT feature, bin, upper_cut, count(*) FILTER (
        coalesce(value > lower_cut, true) AND coalesce(value <= upper_cut, true)
    ) AS flows
    FROM bins JOIN measured USING (feature) GROUP BY ALL
"""


def _flow_code_sql() -> str:
    code_expr = "0"
    partition_clause = "PARTITION BY scenario"
    for name in "dur proto sport dir dport state totpkts totbytes srcbytes".split():
        radix = "5"
        digit = _percentile_bin_sql(name, partition_clause)
        if name in ("proto", "dir", "state"):
            radix = f"count(DISTINCT {name}) OVER ({partition_clause})"
            digit = f"dense_rank() OVER ({partition_clause} ORDER BY {name}) - 1"
        code_expr = f"({code_expr}) * {radix} + {digit}"
    return code_expr


FLOW_CODE = f"""
    SELECT flow_id, scenario, starttime, srcaddr, dstaddr, infected, {_flow_code_sql()} AS code
    FROM (
        SELECT * REPLACE (try_cast(sport AS BIGINT) AS sport, try_cast(dport AS BIGINT) AS dport)
        FROM ({_labelled_flows_sql("srcaddr dstaddr dur proto dir state totpkts totbytes srcbytes")})
    )
    WHERE sport + dport IS NOT NULL
"""

HOST_SEQUENCES = f"""
    SELECT flow_id, infected, srcaddr, row_number() OVER host - 1 AS "position",
           count(*) OVER (PARTITION BY infected, srcaddr) AS host_flows,
           state AS symbol, lead(state) OVER host AS next_symbol
    FROM ({_labelled_flows_sql("srcaddr state")})
    WINDOW host AS (PARTITION BY infected, srcaddr ORDER BY flow_id)
"""

HOST_BIGRAM_PROFILES = f"""
    SELECT infected, srcaddr, symbol, next_symbol, count(*) AS occurrences,
           count(*) / (min(host_flows) - 1) AS frequency
    FROM ({HOST_SEQUENCES}) WHERE next_symbol IS NOT NULL GROUP BY ALL
"""

FLOW_CODE_PAIR_SCORES = f"""
    WITH symbols AS (
        SELECT flow_id, infected, srcaddr, [
            proto, dir, state,
            concat({", ".join(map(_percentile_bin_sql, ("dur", "totpkts", "totbytes", "srcbytes")))})
        ] AS symbol
        FROM ({_labelled_flows_sql("srcaddr proto dir state dur totpkts totbytes srcbytes")})
    ), profiles AS (
        SELECT infected, srcaddr, symbol, follower,
               count(*) / sum(count(*)) OVER (PARTITION BY infected, srcaddr) AS share
        FROM (
            SELECT *, lead(symbol) OVER (PARTITION BY infected, srcaddr ORDER BY flow_id) follower
            FROM symbols
        )
        WHERE follower IS NOT NULL GROUP BY infected, srcaddr, symbol, follower
    ), products AS (
        SELECT a.srcaddr AS model_host, b.srcaddr AS host, b.infected, sum(a.share * b.share) AS dot
        FROM profiles a JOIN profiles b USING (symbol, follower) WHERE a.infected = 1 GROUP BY ALL
    ), hosts AS (
        SELECT DISTINCT infected, srcaddr FROM symbols
    ), pairs AS (
        SELECT a.srcaddr AS model_host, b.srcaddr AS host, b.infected
        FROM hosts a JOIN hosts b ON a.infected = 1 AND (b.infected = 0 OR a.srcaddr <> b.srcaddr)
    )
    SELECT model_host, host, infected, coalesce(dot, 0) AS score, (score > 0.99)::INT AS matched
    FROM pairs LEFT JOIN products USING (model_host, host, infected)
"""
