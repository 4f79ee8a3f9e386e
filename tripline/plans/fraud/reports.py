"""Descriptive payment reports and baseline metrics for evaluating fraud models."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    sort_array,
    struct,
    when,
)

from tripline.functions.labels import flag, threshold_flag
from tripline.functions.times import calendar_parts
from tripline.operators.metrics import (
    confusion_counts,
    curve_points,
    with_pr_auc,
    with_rates,
)
from tripline.operators.ordering import with_position
from tripline.operators.profiling import value_counts
from tripline.operators.quantiles import Distribution
from tripline.operators.sampling import assign_folds
from tripline.plans.fraud.inputs import (
    CHARGEBACK,
    REFUSED,
    SETTLED,
    outcome_is,
    read_transactions,
    filter_traceable,
    unsettled_label,
    is_valid_model_input,
)
from tripline.plans.fraud.loading import transactions_load
from tripline.runtime import run_concurrently, materialize_with_metrics
from tripline.sources.store import Store

TIME_DIMENSIONS = ["weekday", "day", "hour"]


def _read_with_known_issuer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, data_dir).filter(col("bin").isNotNull())


def _read_non_refused(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_transactions(spark, data_dir).filter(~outcome_is(REFUSED))


def _dimensions() -> dict[str, Column]:
    calendar = calendar_parts("creationdate")
    card_dimensions = {
        "country": col("issuercountrycode"),
        "card_type": col("txvariantcode"),
    }
    return card_dimensions | {name: calendar[name] for name in TIME_DIMENSIONS}


def _fraud_rates(transactions: DataFrame, keep_zero: bool) -> DataFrame:
    rates = value_counts(transactions, _dimensions(), outcome_is(CHARGEBACK))
    is_time_dimension = col("dimension").isin(TIME_DIMENSIONS)
    sort_key = when(is_time_dimension, col("value").try_cast("double")).otherwise(
        col("rate")
    )
    report_df, row_count = materialize_with_metrics(
        (rates if keep_zero else rates.filter("hits > 0")).withColumn("order", sort_key)
    )
    return with_position(
        report_df, ["order", "value"], ["dimension"], rows=row_count
    ).selectExpr(
        "dimension",
        "value",
        "rows AS transactions",
        "hits AS chargebacks",
        "rate AS fraud_rate",
        "int(position + 1) AS position",
    )


def fraud_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_zero: bool = False,
) -> DataFrame:
    """Report chargeback rates by issuer country, card type, weekday, day of month and hour.

    `position` is the display order: chronological for calendar dimensions and by ascending rate
    for the others. Values with no chargebacks are excluded unless `keep_zero` is set. Writes
    `fraud_rates`, `outcomes` and `amount_spread`.
    """
    transactions = _read_with_known_issuer(spark, data_dir)
    store = Store(spark, output_dir)
    outcome_counts = transactions.groupBy("simple_journal").agg(
        count("*").alias("transactions")
    )
    rates, *_ = run_concurrently(
        lambda: store.save("fraud_rates", _fraud_rates(transactions, keep_zero)),
        lambda: store.save("outcomes", outcome_counts),
        lambda: store.save("amount_spread", amount_box_stats(spark, data_dir)),
    )
    return rates


def fraud_profile_from_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    text_files: bool = False,
    keep_zero: bool = False,
) -> DataFrame:
    """Load the payment CSV exports and build the fraud report in one run.

    Writes the outputs of `transactions_load` and `fraud_profile`, so `output_dir` can be used as
    `data_dir` for other fraud jobs. If `text_files` is set, raw CSV files are read from `data_dir`.
    """
    output_path = Store(spark, output_dir).folder
    transactions_load(spark, data_dir, output_path, text_files)
    return fraud_profile(spark, output_path, output_path, keep_zero)


def transaction_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by issuer country, card type, card, weekday, day of month and hour."""
    counts = value_counts(
        _read_with_known_issuer(spark, data_dir),
        _dimensions() | {"card": col("card_id")},
    )
    return counts.withColumnRenamed("rows", "transactions")


def class_balance(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Report the share of each outcome in the loaded data, the model input and each fold."""
    outcomes = _read_with_known_issuer(spark, data_dir).select(
        "txid",
        "simple_journal",
        unsettled_label(),
        is_valid_model_input().alias("modelled"),
    )
    deduplicated_df, row_count = materialize_with_metrics(outcomes.distinct())
    scopes = expr(
        "if(modelled, array('loaded', 'model', 'fold_' || fold), array('loaded'))"
    )
    scope_size = F.sum("transactions").over(Window.partitionBy("scope"))
    return (
        assign_folds(deduplicated_df, folds, ["txid"], ["modelled", "label"], row_count)
        .withColumn("scope", explode(scopes))
        .groupBy("scope", "simple_journal")
        .agg(count("*").alias("transactions"))
        .withColumn("share", col("transactions") / scope_size)
    )


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare settled and fraudulent amounts by exact quartiles, whiskers and outlier counts."""
    known_outcome_df = _read_with_known_issuer(spark, data_dir).filter(
        outcome_is(SETTLED, CHARGEBACK)
    )
    stats_df = Distribution(known_outcome_df, "amount", ["simple_journal"]).box_stats()
    return stats_df.withColumnRenamed("size", "transactions")


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted payments with a known issuer and email address per calendar day."""
    day = col("creationdate").cast("date").alias("day")
    payments = filter_traceable(read_transactions(spark, data_dir))
    return payments.groupBy(day).agg(count("*").alias("transactions"))


def _read_card_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = filter_traceable(read_transactions(spark, data_dir)).filter(
        col("card_id").isNotNull()
    )
    chargeback = flag(outcome_is(CHARGEBACK)).alias("chargeback")
    return payments.select(
        "card_id", "creationdate", "txid", "amount", chargeback
    ).distinct()


def card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each card's accepted payments into chronological arrays, one row per card.

    A card's arrays must fit in a single task's memory; `card_timeline` has no such limit.
    """
    history = sort_array(collect_list(struct("creationdate", "txid", "amount")))
    return (
        _read_card_payments(spark, data_dir)
        .groupBy("card_id")
        .agg(
            count("*").alias("transactions"),
            F.sum("chargeback").alias("chargebacks"),
            F.min("creationdate").alias("first_seen"),
            F.max("creationdate").alias("last_seen"),
            history.alias("history"),
        )
        .withColumns({"txids": col("history.txid"), "amounts": col("history.amount")})
        .drop("history")
    )


def card_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each card's accepted payments in chronological order, one row per payment."""
    payments, row_count = materialize_with_metrics(_read_card_payments(spark, data_dir))
    return with_position(
        payments, ["creationdate", "txid"], ["card_id"], "transactions", row_count
    )


def rule_metrics(
    spark: SparkSession, data_dir: str, min_amount: float = 20_000
) -> DataFrame:
    """Evaluate, per merchant, a rule that flags payments of at least `min_amount` as fraud."""
    prediction = threshold_flag(col("amount"), min_amount, inclusive=True)
    predictions_df = _read_non_refused(spark, data_dir).select(
        "accountcode", unsettled_label(), prediction.alias("alarm")
    )
    counts = confusion_counts(
        predictions_df.dropna(), "label", "alarm", ["accountcode"]
    )
    return with_pr_auc(with_rates(counts))


def roc_curve(spark: SparkSession, data_dir: str, score: str = "amount") -> DataFrame:
    """Compute the ROC curve of a column used as a fraud score, one point per distinct value."""
    scored_df = _read_non_refused(spark, data_dir).select(unsettled_label(), score)
    return curve_points(scored_df, "label", score).select(
        "threshold", "tp", "fp", "tpr", "fpr"
    )


def pr_curve(spark: SparkSession, data_dir: str, score: str = "amount") -> DataFrame:
    """Compute the precision-recall curve of a column used as a chargeback score, per currency."""
    scored_df = (
        _read_non_refused(spark, data_dir)
        .filter(col("currencycode").isNotNull())
        .withColumn("label", flag(outcome_is(CHARGEBACK)))
    )
    return curve_points(scored_df, "label", score, ["currencycode"]).select(
        "currencycode", "threshold", "flagged", "tp", "precision", "recall"
    )
