"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from trendlens.functions.predicates import (
    STATIC_ASSET_PATTERN,
    is_behavior,
    is_page_request,
    is_page_view,
    is_static_asset,
)
from trendlens.functions.text import field_at, strict_integer, strip_trailing_cr
from trendlens.functions.timecols import (
    epoch_day,
    format_instant,
    hour_start,
    instant_from_seconds,
    REPORT_TIME_PATTERN,
)

__all__ = [
    "STATIC_ASSET_PATTERN",
    "REPORT_TIME_PATTERN",
    "epoch_day",
    "field_at",
    "format_instant",
    "hour_start",
    "instant_from_seconds",
    "is_behavior",
    "is_page_request",
    "is_page_view",
    "is_static_asset",
    "strict_integer",
    "strip_trailing_cr",
]
