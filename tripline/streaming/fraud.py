"""Streaming job that incrementally updates fraud rates as payments arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tripline.plans.fraud.inputs import CHARGEBACK, outcome_is
from tripline.sources.store import Store
from tripline.streaming.runs import StreamRun


def stream_fraud_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: float | None = None,
) -> DataFrame:
    """Maintain payment volume and chargeback rate per day and issuer country in `daily_rates`.

    Payments are deduplicated without a watermark, so late or repeated ones count exactly once.
    The state store therefore retains every `txid`.
    """
    run = StreamRun(Store(spark, output_dir), data_dir, files_per_batch, poll_seconds)
    group_keys = ["day", "issuercountrycode"]
    payments = (
        run.source("card_transactions")
        .filter("bin IS NOT NULL AND issuercountrycode IS NOT NULL")
        .selectExpr(
            "txid", "date(creationdate) AS day", "issuercountrycode", "simple_journal"
        )
    )
    rates = (
        payments.dropDuplicates(["txid"])
        .groupBy(*group_keys)
        .agg(
            count("*").alias("transactions"),
            count_if(outcome_is(CHARGEBACK)).alias("chargebacks"),
        )
        .withColumn("fraud_rate", col("chargebacks") / col("transactions"))
    )
    return run.keep_current(rates, group_keys, "daily_rates")
