"""Readers for the collector tables, line files and queue records."""

from clickstrand.sources.tables import read_table, table_path
from clickstrand.sources.lines import number_lines
from clickstrand.sources.generated import generate_trades, number_sequence

__all__ = ["read_table", "table_path", "number_lines",
           "generate_trades", "number_sequence"]
