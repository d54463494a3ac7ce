"""Sources: tables (batch, stream, SQL), topics and hub feeds."""

from cellwatch.sources.tables import (
    sql_scan,
    stream_path,
    table_path,
    table_scan,
    table_stream,
)

__all__ = [
    "sql_scan",
    "stream_path",
    "table_path",
    "table_scan",
    "table_stream",
]
