"""DuckDB SQL for the fraud jobs with deterministic results."""

from tripline.plans.sql import (
    RATES,
    confusion_counts_sql,
    lines_after_header_sql,
    parse_lines_sql,
)
from tripline.sources.schemas import TRANSACTION_FIELDS

_CATEGORIES = """
    txvariantcode shoppercountrycode shopperinteraction issuercountrycode currencycode accountcode
""".split()

_DIMENSIONS = """
    SELECT dimension, value, simple_journal
    FROM (
        SELECT simple_journal, issuercountrycode AS country, txvariantcode AS card_type,
               card_id AS card, (isodow(creationdate) - 1)::VARCHAR AS weekday,
               day(creationdate)::VARCHAR AS "day", hour(creationdate)::VARCHAR AS "hour"
        FROM card_transactions WHERE bin IS NOT NULL
    ) UNPIVOT (value FOR dimension IN (country, card_type, card, weekday, "day", "hour"))
"""

_TRACEABLE = """
    SELECT * FROM card_transactions
    WHERE simple_journal <> 'Refused' AND bin IS NOT NULL AND NOT contains(lower(mail_id), 'na')
"""

_LABELLED = """
    SELECT DISTINCT *, (simple_journal <> 'Settled')::INT AS label
    FROM card_transactions WHERE simple_journal <> 'Refused'
"""

_MODEL_ROWS = f"""
    {_LABELLED} AND COLUMNS(* EXCLUDE (bookingdate, mail_id, ip_id, card_id)) IS NOT NULL
"""

_FOLD = "(ntile(10) OVER (PARTITION BY label ORDER BY txid) - 1)::INT"


def _code(column: str) -> str:
    return f"dense_rank() OVER (ORDER BY {column} NULLS FIRST) - 1"


def _numeric_id_sql(column: str, prefix: str) -> str:
    return f"trunc(try_cast(regexp_extract({column}, '^{prefix}(.*)', 1) AS DOUBLE))"


_COMPACT = f"""
    SELECT txid, card::BIGINT AS card, (simple_journal = 'Chargeback')::INT AS label, [
        {_code("issuercountrycode")}, {_code("txvariantcode")}, bin, amount,
        {_code("currencycode")}, {_code("shoppercountrycode")}, {_code("shopperinteraction")},
        {_code("cardverificationcodesupplied")}, least(cvcresponsecode, 3),
        floor(epoch(creationdate)), {_code("accountcode")}, mail, ip, card
    ]::DOUBLE[] AS features
    FROM (
        SELECT DISTINCT *, {_numeric_id_sql("mail_id", "email")} AS mail,
               {_numeric_id_sql("ip_id", "ip")} AS ip, {_numeric_id_sql("card_id", "card")} AS card
        FROM ({_TRACEABLE})
    )
    WHERE cvcresponsecode + mail + ip + card IS NOT NULL
"""

_PARSED_TRANSACTIONS = parse_lines_sql(
    lines_after_header_sql("transaction_csv_lines"),
    TRANSACTION_FIELDS,
    "%Y-%m-%d %H:%M:%S",
    "NA",
)

TRANSACTIONS_LOAD = f"""
    SELECT * EXCLUDE (file_path) RENAME (bin AS card_issuer_identifier),
           amount / 100 AS amount_major,
           hour(creationdate)::INT AS creationdate_hour,
           (isodow(creationdate) - 1)::INT AS creationdate_dayofweek,
           day(creationdate)::INT AS creationdate_dayofmonth,
           month(creationdate)::INT AS creationdate_month
    FROM ({_PARSED_TRANSACTIONS}) WHERE bin IS NOT NULL
"""

FRAUD_PROFILE = f"""
    SELECT *, row_number() OVER (
        PARTITION BY dimension
        ORDER BY if(dimension IN ('country', 'card_type'), fraud_rate, try_cast(value AS INT)),
                 value
    )::INT AS "position"
    FROM (
        SELECT dimension, value, count(*) AS transactions,
               count(*) FILTER (simple_journal = 'Chargeback') AS chargebacks,
               chargebacks / transactions AS fraud_rate
        FROM ({_DIMENSIONS}) WHERE dimension <> 'card' GROUP BY dimension, value
    )
    WHERE chargebacks > 0
"""

TRANSACTION_VALUE_COUNTS = f"""
    SELECT dimension, value, count(*) AS transactions FROM ({_DIMENSIONS}) GROUP BY ALL
"""

CLASS_BALANCE = f"""
    WITH scoped AS (
        SELECT 'loaded' AS scope, simple_journal
        FROM (SELECT DISTINCT * FROM card_transactions WHERE bin IS NOT NULL)
        UNION ALL SELECT 'model', simple_journal FROM ({_MODEL_ROWS})
        UNION ALL SELECT 'fold_' || {_FOLD}, simple_journal FROM ({_MODEL_ROWS})
    )
    SELECT scope, simple_journal, count(*) AS transactions,
           count(*) / sum(count(*)) OVER (PARTITION BY scope) AS share
    FROM scoped GROUP BY scope, simple_journal
"""

AMOUNT_BOX_STATS = """
    WITH boxed AS (
        SELECT simple_journal, amount,
               quantile_cont(amount, 0.25) OVER outcome AS q1,
               quantile_cont(amount, 0.5) OVER outcome AS median,
               quantile_cont(amount, 0.75) OVER outcome AS q3
        FROM card_transactions
        WHERE bin IS NOT NULL AND simple_journal IN ('Settled', 'Chargeback')
        WINDOW outcome AS (PARTITION BY simple_journal)
    )
    SELECT simple_journal, count(*) AS transactions, q1, median, q3,
           min(amount) FILTER (amount >= low) AS low_whisker,
           max(amount) FILTER (amount <= high) AS high_whisker,
           count(*) FILTER (amount NOT BETWEEN low AND high) AS outliers
    FROM (SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM boxed)
    GROUP BY ALL
"""

DAILY_VOLUME = f"""
    SELECT creationdate::DATE AS "day", count(*) AS transactions FROM ({_TRACEABLE}) GROUP BY ALL
"""

CARD_HISTORY = f"""
    SELECT card_id, count(*) AS transactions,
           count(*) FILTER (simple_journal = 'Chargeback') AS chargebacks,
           min(creationdate) AS first_seen, max(creationdate) AS last_seen,
           list(txid ORDER BY creationdate, txid) AS txids,
           list(amount ORDER BY creationdate, txid) AS amounts
    FROM (SELECT DISTINCT * FROM ({_TRACEABLE}) WHERE card_id IS NOT NULL) GROUP BY card_id
"""

CARD_TIMELINE = f"""
    SELECT card_id, creationdate, txid, amount, (simple_journal = 'Chargeback')::INT AS chargeback,
           row_number() OVER (PARTITION BY card_id ORDER BY creationdate, txid) - 1 AS "position",
           count(*) OVER (PARTITION BY card_id) AS transactions
    FROM (SELECT DISTINCT * FROM ({_TRACEABLE}) WHERE card_id IS NOT NULL)
"""

RULE_METRICS = f"""
    SELECT *, recall * (1 + "precision") / 2
              + (1 - recall) * ("precision" + (tp + fn) / (tp + fp + fn + tn)) / 2 AS pr_area
    FROM (
        SELECT *, {RATES} FROM (
            SELECT accountcode, {confusion_counts_sql("simple_journal <> 'Settled'", "amount >= 20000")}
            FROM card_transactions WHERE simple_journal <> 'Refused' AND accountcode IS NOT NULL
            GROUP BY accountcode
        )
    )
"""

ROC_CURVE = """
    SELECT DISTINCT amount AS threshold,
           count(*) FILTER (fraud) OVER falling AS tp,
           count(*) FILTER (NOT fraud) OVER falling AS fp,
           tp / nullif(count(*) FILTER (fraud) OVER (), 0) AS tpr,
           fp / nullif(count(*) FILTER (NOT fraud) OVER (), 0) AS fpr
    FROM (SELECT *, simple_journal <> 'Settled' AS fraud FROM card_transactions)
    WHERE simple_journal <> 'Refused'
    WINDOW falling AS (ORDER BY amount DESC)
"""

PR_CURVE = """
    SELECT DISTINCT currencycode, amount AS threshold, count(*) OVER falling AS flagged,
           count(*) FILTER (fraud) OVER falling AS tp, tp / flagged AS "precision",
           tp / greatest(count(*) FILTER (fraud) OVER (PARTITION BY currencycode), 1) AS recall
    FROM (SELECT *, simple_journal = 'Chargeback' AS fraud FROM card_transactions)
    WHERE simple_journal <> 'Refused' AND currencycode IS NOT NULL
    WINDOW falling AS (PARTITION BY currencycode ORDER BY amount DESC)
"""

_RANKS = ", ".join(
    f"if({name} IS NULL, NULL, dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1) AS {name}"
    for name, dtype in TRANSACTION_FIELDS.items()
    if dtype == "string" and name != "simple_journal"
)

LABEL_ENCODE = f"SELECT DISTINCT txid, {_RANKS} FROM card_transactions"

_LEVELS = ", ".join(
    f"list_sort(list(DISTINCT {name})) AS all_{name}" for name in _CATEGORIES
)
_INDICATORS = " || ".join(
    f"[(v = {name})::DOUBLE FOR v IN all_{name}]" for name in _CATEGORIES
)

ONE_HOT_FEATURES = f"""
    SELECT txid, label, [
        bin, amount, cardverificationcodesupplied::INT, cvcresponsecode, hour(creationdate),
        isodow(creationdate) - 1, month(creationdate), day(creationdate)
    ]::DOUBLE[] || {_INDICATORS} AS features
    FROM ({_MODEL_ROWS}), (SELECT {_LEVELS} FROM ({_MODEL_ROWS}))
"""

_SCALED = ", ".join(
    f"""("{name}" - min("{name}") OVER ())
        / coalesce(nullif(max("{name}") OVER () - min("{name}") OVER (), 0), 1) AS "{name}" """
    for name in ("bin", "amount", "cvcresponsecode", "hour", "weekday", "month", "day")
)

MIN_MAX_SCALE = f"""
    SELECT txid, {_SCALED}
    FROM (
        SELECT DISTINCT *, hour(creationdate) AS "hour", isodow(creationdate) - 1 AS weekday,
               month(creationdate) AS "month", day(creationdate) AS "day"
        FROM card_transactions
    )
"""

STRATIFIED_FOLDS = f"""
    SELECT txid, label, row_number() OVER (PARTITION BY label ORDER BY txid) - 1 AS "position",
           {_FOLD} AS fold
    FROM ({_LABELLED})
"""

FRAUD_FEATURE_EXPORT = f"SELECT txid, features, label FROM ({_COMPACT})"

CARD_FEATURE_MEANS = f"""
    SELECT card, count(*) AS transactions,
           [{", ".join(f"avg(features[{index}])" for index in range(1, 15))}] AS means
    FROM ({_COMPACT}) GROUP BY card
"""

NAIVE_BAYES_CROSS_VALIDATE = f"""
    WITH entries AS (
        SELECT txid, label, fold, generate_subscripts(features, 1) AS feature, unnest(features) AS x
        FROM (SELECT *, {_FOLD} AS fold FROM ({ONE_HOT_FEATURES}))
    ), training AS (
        SELECT tested.fold, label, feature, x
        FROM entries JOIN range(10) AS tested(fold) ON tested.fold <> entries.fold
    ), floors AS (
        SELECT fold, nullif(1e-9 * max(spread), 0) AS added
        FROM (SELECT fold, feature, var_pop(x) AS spread FROM training GROUP BY ALL) GROUP BY fold
    ), shapes AS (
        SELECT fold, label, feature, count(*) AS n, avg(x) AS m, var_pop(x) + min(added) AS v
        FROM training JOIN floors USING (fold) GROUP BY fold, label, feature
    )
    SELECT txid, e.fold, e.label,
           ln(min(b.n) / min(a.n))
           + sum(ln(a.v / b.v) + (x - a.m) ^ 2 / a.v - (x - b.m) ^ 2 / b.v) / 2 AS log_odds,
           coalesce(log_odds > 0, false)::INT AS prediction
    FROM entries e
    LEFT JOIN shapes a ON a.fold = e.fold AND a.feature = e.feature AND a.label = 0
    LEFT JOIN shapes b ON b.fold = e.fold AND b.feature = e.feature AND b.label = 1
    GROUP BY txid, e.fold, e.label
"""

FRAUD_PROFILE_FROM_EXPORTS = (
    f"WITH card_transactions AS ({_PARSED_TRANSACTIONS}) {FRAUD_PROFILE}"
)
