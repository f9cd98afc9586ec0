"""Raw sources, sinks and named views."""

from shopflow.sources.raw import RAW_SCHEMAS, RawTables, append_raw, read_raw, read_raw_folder
from shopflow.sources.sample import sample_rows
from shopflow.sources.tables import latest_version, read_table, register_views, write_table

__all__ = [
    "RAW_SCHEMAS",
    "RawTables",
    "append_raw",
    "latest_version",
    "read_raw",
    "read_raw_folder",
    "read_table",
    "register_views",
    "sample_rows",
    "write_table",
]
