"""Jobs for water-plant sensor readings: preparation, statistics and attack detection."""

from tripline.plans.sensors.forecasts import (
    ar_order_sweep,
    arma_detector,
    arma_fit_forecast,
    detector_comparison,
    seasonal_decompose,
    signal_alarm_report,
)
from tripline.plans.sensors.preparation import (
    sensor_block_export,
    sensor_load,
    sensor_prepare,
    sensor_sample,
    sensor_z_scores,
)
from tripline.plans.sensors.residuals import (
    alarm_incidents,
    pca_detector,
    pca_detector_from_recordings,
    pca_projectors,
    pca_spectrum,
    pca_training_residuals,
    residual_histogram,
    residual_threshold_sweep,
)
from tripline.plans.sensors.statistics import (
    normality_test,
    sensor_summary,
    signal_correlation,
)

__all__ = [
    "alarm_incidents",
    "ar_order_sweep",
    "arma_detector",
    "arma_fit_forecast",
    "detector_comparison",
    "normality_test",
    "pca_detector",
    "pca_detector_from_recordings",
    "pca_projectors",
    "pca_spectrum",
    "pca_training_residuals",
    "residual_histogram",
    "residual_threshold_sweep",
    "seasonal_decompose",
    "sensor_block_export",
    "sensor_load",
    "sensor_prepare",
    "sensor_sample",
    "sensor_summary",
    "sensor_z_scores",
    "signal_alarm_report",
    "signal_correlation",
]
