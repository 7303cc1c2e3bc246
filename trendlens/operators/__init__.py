"""DataFrame -> DataFrame building blocks that work on batch and streaming input."""

from trendlens.operators.ranking import number_within, top_n
from trendlens.operators.windows import (
    SlidingWindow,
    sliding_counts,
    window_memberships,
)

__all__ = ["SlidingWindow", "number_within", "sliding_counts", "top_n", "window_memberships"]
