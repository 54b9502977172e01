"""Readers and writers: typed raw tables in, profiles, reports and exports out."""

from crema.sources.tables import SCHEMAS, SchemaMismatch, Tables, load_tables, read_table

__all__ = ["SCHEMAS", "SchemaMismatch", "Tables", "load_tables", "read_table"]
