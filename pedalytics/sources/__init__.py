"""Readers for the sales and manufacturing extracts."""

from pedalytics.sources.schemas import SCHEMAS
from pedalytics.sources.tables import Tables, as_tables, read_table, report, table_path

__all__ = ["SCHEMAS", "Tables", "as_tables", "read_table", "report", "table_path"]
