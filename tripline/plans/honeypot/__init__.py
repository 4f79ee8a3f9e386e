"""Jobs that analyse honeypot source addresses with exact counts and sketches."""

from tripline.plans.honeypot.addresses import (
    source_ip_extract,
    source_overlap,
    top_sources,
)
from tripline.plans.honeypot.summaries import (
    approx_distinct_sources,
    bloom_error_sweep,
    bloom_overlap,
    count_min_error_sweep,
    count_min_estimates,
    frequent_sources,
    frequent_top_comparison,
)

__all__ = [
    "approx_distinct_sources",
    "bloom_error_sweep",
    "bloom_overlap",
    "count_min_error_sweep",
    "count_min_estimates",
    "frequent_sources",
    "frequent_top_comparison",
    "source_ip_extract",
    "source_overlap",
    "top_sources",
]
