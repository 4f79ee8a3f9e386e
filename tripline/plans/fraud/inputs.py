"""Transaction filters and feature encodings (one-hot, ordinal and compact) for the fraud jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tripline.functions.labels import flag
from tripline.functions.numeric import clip_upper
from tripline.functions.text import has_missing_marker, parse_numeric_id
from tripline.functions.times import calendar_parts, epoch_seconds
from tripline.functions.vectors import assemble_vector
from tripline.models.folds import Folds
from tripline.operators.encoding import category_levels, one_hot_vector, ordinal_encode
from tripline.operators.sampling import assign_folds
from tripline.runtime import run_concurrently, materialize, materialize_with_metrics
from tripline.sources.schemas import TRANSACTION_FIELDS
from tripline.sources.tables import read_table

# Payment outcomes. Refused payments have no ground-truth fraud label.
SETTLED = "Settled"
CHARGEBACK = "Chargeback"
REFUSED = "Refused"

# CVC response codes at or above this value all mean that no check was performed.
CVC_NOT_CHECKED = 3

ID_PREFIXES = {"mail_id": "email", "ip_id": "ip", "card_id": "card"}
MEASURE_COLUMNS = ["bin", "amount", "cardverificationcodesupplied", "cvcresponsecode"]
NUMERIC_FEATURES = [*MEASURE_COLUMNS, "hour", "weekday", "month", "day"]
CATEGORICAL_FEATURES = [
    "txvariantcode",
    "shoppercountrycode",
    "shopperinteraction",
    "issuercountrycode",
    "currencycode",
    "accountcode",
]
TEXT_COLUMNS = [
    name for name in TRANSACTION_FIELDS if name in (*CATEGORICAL_FEATURES, *ID_PREFIXES)
]

# Exclude the booking date to avoid target leakage: it records when a fraud was reported.
COMPACT_FEATURES = [
    name
    for name in TRANSACTION_FIELDS
    if name not in ("txid", "bookingdate", "simple_journal")
]


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read card transactions from `data_dir`. Rows with the same `txid` are duplicates."""
    return read_table(spark, data_dir, "card_transactions")


def outcome_is(*outcomes: str) -> Column:
    """Return a predicate matching payments with any of the given outcomes."""
    return col("simple_journal").isin(*outcomes)


def filter_traceable(transactions: DataFrame) -> DataFrame:
    """Return non-refused payments with a known issuer and email address."""
    has_issuer_and_email = col("bin").isNotNull() & ~has_missing_marker(col("mail_id"))
    return transactions.filter(has_issuer_and_email & ~outcome_is(REFUSED))


def is_valid_model_input(text_columns: Sequence[str] = CATEGORICAL_FEATURES) -> Column:
    """Match non-refused payments with non-null id, creation date, measures and `text_columns`."""
    required_columns = ["txid", "creationdate", *MEASURE_COLUMNS, *text_columns]
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in required_columns))
    return is_complete & ~outcome_is(REFUSED)


def unsettled_label() -> Column:
    """Return the `label` column for non-refused payments: 0 if settled, otherwise 1."""
    return flag(~outcome_is(SETTLED)).alias("label")


def _select_model_columns(
    transactions: DataFrame, text_columns: Sequence[str]
) -> DataFrame:
    valid_df = transactions.filter(is_valid_model_input(text_columns)).withColumns(
        calendar_parts("creationdate")
    )
    return valid_df.select(
        col("txid").alias("id"), unsettled_label(), *NUMERIC_FEATURES, *text_columns
    )


def one_hot_with_levels(
    transactions: DataFrame,
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return the `one_hot_matrix` result and the category levels used to encode it."""
    input_df = _select_model_columns(transactions, CATEGORICAL_FEATURES)
    deduplicated_df, levels = run_concurrently(
        lambda: materialize(input_df.distinct()),
        lambda: category_levels(input_df, CATEGORICAL_FEATURES),
    )
    return (
        deduplicated_df.select(
            "id", "label", one_hot_vector(NUMERIC_FEATURES, levels).alias("features")
        ),
        levels,
    )


def one_hot_matrix(transactions: DataFrame) -> DataFrame:
    """Return `id`, `label` and `features` (unscaled NUMERIC_FEATURES, then one-hot categories)."""
    return one_hot_with_levels(transactions)[0]


def _with_folds(df: DataFrame, num_folds: int) -> DataFrame:
    deduplicated_df, row_count = materialize_with_metrics(df.distinct())
    return materialize(
        assign_folds(deduplicated_df, num_folds, ["id"], ["label"], row_count)
    )


def one_hot_folds(transactions: DataFrame, num_folds: int) -> Folds:
    """Split the `one_hot_matrix` rows into stratified folds, contiguous by id within each label."""
    input_df = _select_model_columns(transactions, CATEGORICAL_FEATURES)
    folds_df, levels = run_concurrently(
        lambda: _with_folds(input_df, num_folds),
        lambda: category_levels(input_df, CATEGORICAL_FEATURES),
    )
    return Folds.of(
        folds_df.withColumn("features", one_hot_vector(NUMERIC_FEATURES, levels)),
        num_folds,
    )


def ordinal_encoded_folds(transactions: DataFrame, num_folds: int) -> Folds:
    """Build folds with the id, NUMERIC_FEATURES and ordinal-encoded text columns as features."""
    encoded_df = ordinal_encode(
        _with_folds(_select_model_columns(transactions, TEXT_COLUMNS), num_folds),
        TEXT_COLUMNS,
    )
    features = assemble_vector(["id", *NUMERIC_FEATURES, *TEXT_COLUMNS]).alias(
        "features"
    )
    return Folds.of(
        materialize(encoded_df.select("id", "fold", "label", features)), num_folds
    )


def compact_matrix(transactions: DataFrame) -> DataFrame:
    """Return `txid`, `card`, a vector of COMPACT_FEATURES and `label` (1 for a chargeback).

    Ids are parsed to their numeric suffix, the creation date is converted to epoch seconds, and
    categories are ordinal-encoded with nulls first.
    """
    numeric_exprs = {
        name: parse_numeric_id(col(name), prefix)
        for name, prefix in ID_PREFIXES.items()
    }
    numeric_exprs["cvcresponsecode"] = clip_upper(
        col("cvcresponsecode"), CVC_NOT_CHECKED
    )
    numeric_exprs["creationdate"] = epoch_seconds(col("creationdate"))
    payments = materialize(
        filter_traceable(transactions)
        .withColumns(numeric_exprs)
        .dropna(subset=list(numeric_exprs))
        .select("txid", flag(outcome_is(CHARGEBACK)).alias("label"), *COMPACT_FEATURES)
        .distinct()
    )
    encoded_df = ordinal_encode(
        payments,
        [*CATEGORICAL_FEATURES, "cardverificationcodesupplied"],
        code_nulls=True,
    )
    features = assemble_vector(COMPACT_FEATURES).alias("features")
    return encoded_df.select("txid", col("card_id").alias("card"), features, "label")
