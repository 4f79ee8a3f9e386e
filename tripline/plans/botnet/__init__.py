"""Network flow jobs: botnet classification, flow symbols and host fingerprints."""

from tripline.plans.botnet.classification import (
    botnet_classifier,
    botnet_classifier_from_captures,
    curve_areas,
    flow_count_features,
    host_rollup,
    nested_counts,
    scenario_results_refresh,
    svm_flow_predictions,
)
from tripline.plans.botnet.fingerprints import (
    botnet_fingerprint,
    fingerprint_best_matches,
    fingerprint_score_histograms,
    flow_code_pair_scores,
    host_bigram_profiles,
    host_sequences,
)
from tripline.plans.botnet.loading import netflow_load
from tripline.plans.botnet.screening import botnet_screen_background
from tripline.plans.botnet.symbols import (
    approx_flow_cuts,
    elbow_curve,
    flow_code,
    flow_distinct_counts,
    infected_host_clusters,
    kmeans_symbols,
    percentile_bins,
)

__all__ = [
    "approx_flow_cuts",
    "botnet_classifier",
    "botnet_classifier_from_captures",
    "botnet_fingerprint",
    "botnet_screen_background",
    "curve_areas",
    "elbow_curve",
    "fingerprint_best_matches",
    "fingerprint_score_histograms",
    "flow_code",
    "flow_code_pair_scores",
    "flow_count_features",
    "flow_distinct_counts",
    "host_bigram_profiles",
    "host_rollup",
    "host_sequences",
    "infected_host_clusters",
    "kmeans_symbols",
    "nested_counts",
    "netflow_load",
    "percentile_bins",
    "scenario_results_refresh",
    "svm_flow_predictions",
]
