"""Writers: datasets by path, managed tables, views."""

from gemline.sinks.datasets import SchemaMismatch, append_dataset, check_append, stored_schema, write_dataset
from gemline.sinks.tables import cached_view, ensure_database, publish_view, save_bucketed_table, save_table

__all__ = [
    "SchemaMismatch",
    "append_dataset",
    "cached_view",
    "check_append",
    "ensure_database",
    "publish_view",
    "save_bucketed_table",
    "save_table",
    "stored_schema",
    "write_dataset",
]
