"""Readers and parsers for the shop's event tables and raw log feeds."""

from trendlens.sources.tables import read_table
from trendlens.sources.text_lines import read_text_lines

__all__ = ["read_table", "read_text_lines"]
