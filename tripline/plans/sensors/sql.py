"""DuckDB reference queries for sensor jobs that need no matrix decomposition or model search."""

from tripline.plans.sql import (
    confusion_counts_sql,
    lines_after_header_sql,
    snap_to_zero_sql,
    parse_lines_sql,
)
from tripline.sources.schemas import SENSOR_FIELDS, SIGNALS

_SIGNAL_VECTOR = f"[{', '.join(SIGNALS)}]"
_ATTACK_FLAG = "coalesce(normal_attack IN ('Attack', 'A ttack'), false)::INT"

_SENSOR_SETS_CTE = f"""
    WITH split_rows AS (
        SELECT *, {_ATTACK_FLAG} AS attack, if(
            max(attack) OVER (PARTITION BY plant_id ORDER BY reading_id) = 1, 'test', 'train'
        ) AS split
        FROM sensor_readings
    ), entries AS (
        SELECT reading_id, plant_id, recording, split, place, ts, attack,
               unnest(range({len(SIGNALS)})) AS entry, unnest({SIGNALS}) AS signal,
               unnest({_SIGNAL_VECTOR}) AS value
        FROM (
            SELECT *, rank() OVER (PARTITION BY plant_id, split ORDER BY reading_id) - 1 AS place
            FROM split_rows
        )
    ), kept AS (
        SELECT plant_id, signal, true AS is_kept FROM entries WHERE split = 'train'
        GROUP BY plant_id, signal HAVING count(DISTINCT value) + max((value IS NULL)::INT) >= 3
    ), blocks AS (
        SELECT plant_id, split, place // 900 AS block, signal, count(*) AS readings,
               avg(value) AS mean, max(attack) AS attack
        FROM entries JOIN kept USING (plant_id, signal) GROUP BY ALL
    )
"""

_KNOWN_FILES = f"""
    SELECT * FROM ({lines_after_header_sql("sensor_csv_lines")})
    WINDOW file AS (PARTITION BY file_path ORDER BY line_id)
    QUALIFY row_number() OVER file > 1 AND first([trim(name) FOR name IN fields]) OVER file
        = {["Timestamp", *map(str.upper, SIGNALS), "Normal/Attack"]}
"""

SENSOR_LOAD = f"""
    SELECT line_id, file_path,
           row_number() OVER (PARTITION BY file_path ORDER BY line_id) - 1 AS "position",
           ts, {_SIGNAL_VECTOR} AS signals, {_ATTACK_FLAG} AS attack
    FROM ({parse_lines_sql(_KNOWN_FILES, SENSOR_FIELDS, "%d/%m/%Y %I:%M:%S %p")})
"""

SENSOR_PREPARE = f"""
    {_SENSOR_SETS_CTE}
    SELECT reading_id, plant_id, split, place AS "position", ts, attack,
           coalesce(string_agg(signal, ',' ORDER BY entry) FILTER (is_kept), '') AS signal_names,
           coalesce(list(value ORDER BY entry) FILTER (is_kept), []) AS signals
    FROM entries LEFT JOIN kept USING (plant_id, signal) GROUP BY ALL
"""

SENSOR_BLOCK_EXPORT = f"{_SENSOR_SETS_CTE} SELECT * FROM blocks"

SENSOR_SUMMARY = f"""
    {_SENSOR_SETS_CTE}
    SELECT plant_id, split, signal, count(*) AS readings,
           first(ts ORDER BY reading_id) AS first_ts, last(ts ORDER BY reading_id) AS last_ts,
           count(*) - count(value) AS missing, count(DISTINCT value) AS distinct_values,
           min(value) AS minimum, max(value) AS maximum
    FROM entries GROUP BY ALL
"""

SENSOR_Z_SCORES = f"""
    {_SENSOR_SETS_CTE}, scales AS (
        SELECT plant_id, split, signal, favg(value) AS mean,
               if(min(value) < max(value), stddev_pop(value), 'infinity'::DOUBLE) AS deviation
        FROM entries GROUP BY ALL
    )
    SELECT reading_id, plant_id, split,
           list({snap_to_zero_sql("(value - mean) / deviation")} ORDER BY entry) AS z_scores
    FROM entries JOIN scales USING (plant_id, split, signal) GROUP BY ALL
"""

SIGNAL_CORRELATION = f"""
    {_SENSOR_SETS_CTE}, pairs AS (
        SELECT a.plant_id, a.signal AS signal_a, b.signal AS signal_b,
               a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
        FROM entries a JOIN entries b ON a.reading_id = b.reading_id AND a.signal < b.signal
    )
    SELECT plant_id, signal_a, signal_b, count(x) AS readings,
           if(min(x) < max(x) AND min(y) < max(y), {snap_to_zero_sql("corr(x, y)")}, NULL) AS correlation
    FROM pairs GROUP BY ALL
"""

NORMALITY_TEST = f"""
    {_SENSOR_SETS_CTE}, shapes AS (
        SELECT plant_id, recording, signal, count(d) AS readings,
               if(count(d) >= 8 AND min(d) < max(d), count(d), NULL)::DOUBLE AS n,
               if(n > 0, {snap_to_zero_sql("avg(d ^ 3) / avg(d ^ 2) ^ 1.5")}, NULL) AS skewness,
               if(n > 0, avg(d ^ 4) / avg(d ^ 2) ^ 2 - 3, NULL) AS kurtosis
        FROM (
            SELECT *, value - favg(value) OVER (PARTITION BY plant_id, recording, signal) AS d
            FROM entries
        )
        GROUP BY plant_id, recording, signal
    ), terms AS (
        SELECT *, skewness * sqrt((n + 1) * (n + 3) / (6 * (n - 2))) AS y,
               sqrt(6 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
                    / ((n - 2) * (n + 5) * (n + 7) * (n + 9)) - 2) - 1 AS w2,
               (kurtosis + 3 - 3 * (n - 1) / (n + 1))
               / sqrt(24 * n * (n - 2) * (n - 3) / ((n + 1) ^ 2 * (n + 3) * (n + 5))) AS x,
               6 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
               * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3))) AS b,
               6 + 8 / b * (2 / b + sqrt(1 + 4 / b ^ 2)) AS a
        FROM shapes
    )
    SELECT plant_id, recording, signal, readings, skewness, kurtosis,
           asinh(y / sqrt(2 / (w2 - 1))) ^ 2 / ln(sqrt(w2))
           + (1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + x * sqrt(2 / (a - 4))))) ^ 2 * 9 * a / 2
           AS k2,
           if(exp(-k2 / 2) < 1e-100, 0, exp(-k2 / 2)) AS p_value
    FROM terms
"""

SIGNAL_ALARM_REPORT = f"""
    {_SENSOR_SETS_CTE}, bands AS (
        SELECT plant_id, signal, avg(mean) FILTER (split = 'train') AS centre,
               2 * stddev_samp(mean) FILTER (split = 'train') AS reach
        FROM blocks GROUP BY plant_id, signal HAVING count(mean) = count(*) AND reach IS NOT NULL
    ), counts AS (
        SELECT plant_id, signal, {confusion_counts_sql("attack = 1", "abs(mean - centre) > reach")},
               count(*) AS n, ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)) / n ^ 2 AS chance
        FROM blocks JOIN bands USING (plant_id, signal) WHERE split = 'test'
        GROUP BY plant_id, signal
    )
    SELECT * EXCLUDE (n, chance), (tp + tn) / n AS accuracy,
           {snap_to_zero_sql("(accuracy - chance) / nullif(1 - chance, 0)")} AS kappa,
           greatest(tp + fn, fp + tn) / n AS no_information_rate,
           (abs(fp - fn) - 1) ^ 2 / nullif(fp + fn, 0) AS mcnemar,
           tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
           tp / nullif(tp + fp, 0) AS ppv, tn / nullif(tn + fn, 0) AS npv,
           (tp + fn) / n AS prevalence, tp / n AS detection_rate,
           (tp + fp) / n AS detection_prevalence,
           (sensitivity + specificity) / 2 AS balanced_accuracy
    FROM counts
"""

SEASONAL_DECOMPOSE = f"""
    {_SENSOR_SETS_CTE}, trends AS (
        SELECT plant_id, signal, block, mean, block % 4 AS phase,
               (lag(mean, 2) OVER series + lead(mean, 2) OVER series) / 8
               + (lag(mean) OVER series + mean + lead(mean) OVER series) / 4 AS smooth
        FROM blocks WHERE split = 'train'
        WINDOW series AS (PARTITION BY plant_id, signal ORDER BY block)
    ), figures AS (
        SELECT plant_id, signal, phase,
               if(count(figure) OVER series = 4, figure - avg(figure) OVER series, NULL) AS season
        FROM (SELECT plant_id, signal, phase, avg(mean - smooth) AS figure FROM trends GROUP BY ALL)
        WINDOW series AS (PARTITION BY plant_id, signal)
    )
    SELECT plant_id, signal, block, {snap_to_zero_sql("mean")} AS value, {snap_to_zero_sql("smooth")} AS trend,
           {snap_to_zero_sql("season")} AS seasonal, {snap_to_zero_sql("mean - smooth - season")} AS remainder
    FROM trends JOIN figures USING (plant_id, signal, phase)
"""
