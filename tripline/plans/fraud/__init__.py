"""Card payment jobs: reporting, feature engineering and fraud classification."""

from tripline.plans.fraud.features import (
    approx_fraud_neighbours,
    card_feature_means,
    fraud_feature_export,
    label_encode,
    lda_project,
    min_max_scale,
    one_hot_features,
    pca_project,
    smote_oversample,
    stratified_folds,
)
from tripline.plans.fraud.loading import transactions_load
from tripline.plans.fraud.reports import (
    amount_box_stats,
    card_history,
    card_timeline,
    class_balance,
    daily_volume,
    fraud_profile,
    fraud_profile_from_exports,
    pr_curve,
    roc_curve,
    rule_metrics,
    transaction_value_counts,
)
from tripline.plans.fraud.scoring import fraud_score_new_payments, fraud_scores

__all__ = [
    "amount_box_stats",
    "approx_fraud_neighbours",
    "card_feature_means",
    "card_history",
    "card_timeline",
    "class_balance",
    "daily_volume",
    "fraud_feature_export",
    "fraud_profile",
    "fraud_profile_from_exports",
    "fraud_score_new_payments",
    "fraud_scores",
    "label_encode",
    "lda_project",
    "min_max_scale",
    "one_hot_features",
    "pca_project",
    "pr_curve",
    "roc_curve",
    "rule_metrics",
    "smote_oversample",
    "stratified_folds",
    "transaction_value_counts",
    "transactions_load",
]
