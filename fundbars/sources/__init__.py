"""Typed readers for the warehouse's stored tables and landed payloads."""

from fundbars.sources.schemas import SCHEMAS
from fundbars.sources.landing import read_landed_json
from fundbars.sources.tables import Tables, read_table, register_views

__all__ = ["SCHEMAS", "Tables", "read_landed_json", "read_table", "register_views"]
