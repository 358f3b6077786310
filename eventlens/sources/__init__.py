"""Sources and sinks: declared feed schemas, readers and writers."""

from eventlens.sources.readers import (
    read_csv,
    read_feed,
    read_json,
    read_json_array,
    read_parquet,
)
from eventlens.sources.schemas import FEEDS
from eventlens.sources.writers import (
    write_bucketed,
    write_csv,
    write_json_array,
    write_json_lines,
    write_partitioned,
    write_table,
)

__all__ = [
    "FEEDS",
    "read_csv",
    "read_feed",
    "read_json",
    "read_json_array",
    "read_parquet",
    "write_bucketed",
    "write_csv",
    "write_json_array",
    "write_json_lines",
    "write_partitioned",
    "write_table",
]
