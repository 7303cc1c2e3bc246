"""Event predicates: page views, GET page requests and static assets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URL is a static asset when the whole request target ends in one of these
# extensions, case-sensitively: .css .js .png .ico .txt .jpg.  Query strings
# are part of the target, so "/a.css?v=1" is not an asset.  rlike searches, so
# the pattern is anchored; \z (not $) so a trailing line break never matches.
STATIC_ASSET_PATTERN = r"^.+\.(css|js|png|ico|txt|jpg)\z"

# The behavior value that marks a page view, compared exactly.
PAGE_VIEW = "pv"
# The request method that hot-page rankings keep, compared exactly.
PAGE_METHOD = "GET"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_behavior(behavior: str | Column, value: str) -> Column:
    """True when the behavior equals ``value`` exactly (no trimming or folding)."""
    return _col(behavior) == F.lit(value)


def is_page_view(behavior: str | Column = "behavior") -> Column:
    """True for page-view events: behavior is exactly 'pv'."""
    return is_behavior(behavior, PAGE_VIEW)


def is_static_asset(url: str | Column = "url") -> Column:
    """True when the URL as a whole names a static asset."""
    return _col(url).rlike(STATIC_ASSET_PATTERN)


def is_page_request(method: str | Column = "method", url: str | Column = "url") -> Column:
    """True for GET requests of non-asset URLs, the input of hot-page rankings."""
    return (_col(method) == F.lit(PAGE_METHOD)) & ~is_static_asset(url)
