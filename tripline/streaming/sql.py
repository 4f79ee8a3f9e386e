"""DuckDB SQL for the final results of streaming jobs that have no batch equivalent."""

DAILY_FRAUD_RATES = """
    SELECT creationdate::DATE AS "day", issuercountrycode, count(*) AS transactions,
           count(*) FILTER (simple_journal = 'Chargeback') AS chargebacks,
           chargebacks / transactions AS fraud_rate
    FROM (SELECT DISTINCT * FROM card_transactions)
    WHERE bin IS NOT NULL AND issuercountrycode IS NOT NULL
    GROUP BY 1, 2
"""
