"""Ingest the payment CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripline.functions.numeric import to_major_units
from tripline.functions.times import calendar_parts
from tripline.runtime import run_concurrently
from tripline.sources.exports import get_valid_records, parse_transactions, rejected
from tripline.sources.schemas import TRANSACTION_FIELDS
from tripline.sources.store import Store
from tripline.sources.tables import read_lines


def transactions_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_files: bool = False,
) -> DataFrame:
    """Validate the payment CSV exports and write them as a typed table with calendar features.

    Payments without an issuer number are dropped. Writes `rejected_lines` and
    `card_transactions.parquet`, so `output_dir` can be used as `data_dir` for the fraud jobs.
    If `text_files` is set, raw CSV files are read from `data_dir`.
    """
    parsed_df = parse_transactions(
        read_lines(spark, data_dir, "transaction_csv_lines", text_files)
    )
    calendar = calendar_parts("creationdate")
    transactions = (
        get_valid_records(parsed_df)
        .filter(col("bin").isNotNull())
        .select(
            "line_id",
            *TRANSACTION_FIELDS,
            to_major_units(col("amount")).alias("amount_major"),
            calendar["hour"].alias("creationdate_hour"),
            calendar["weekday"].alias("creationdate_dayofweek"),
            calendar["day"].alias("creationdate_dayofmonth"),
            calendar["month"].alias("creationdate_month"),
        )
    )
    store = Store(spark, output_dir)
    saved_df, _ = run_concurrently(
        lambda: store.save("card_transactions.parquet", transactions),
        lambda: store.save("rejected_lines", rejected(parsed_df)),
    )
    return saved_df.withColumnRenamed("bin", "card_issuer_identifier")
