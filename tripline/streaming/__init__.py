"""Structured Streaming jobs.

Each job processes the available files in its input table, updates its tables in `output_dir`
and returns the current result. Rerunning with the same `output_dir` resumes from the checkpoint,
including after a failure. `files_per_batch` limits the micro-batch size. With `poll_seconds`, a job
polls for new files at that interval until its query is stopped.
"""

from tripline.streaming.botnet import stream_flow_counts, stream_host_profiles
from tripline.streaming.fraud import stream_fraud_rates
from tripline.streaming.honeypot import (
    stream_bloom,
    stream_count_min,
    stream_frequent_sources,
)
from tripline.streaming.sensors import stream_pca_alarms

__all__ = [
    "stream_bloom",
    "stream_count_min",
    "stream_flow_counts",
    "stream_fraud_rates",
    "stream_frequent_sources",
    "stream_host_profiles",
    "stream_pca_alarms",
]
