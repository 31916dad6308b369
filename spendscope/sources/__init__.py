"""File sources and sinks, record types and the shared output folder."""

from spendscope.sources.files import (
    as_text,
    csv_header_scan,
    csv_inferred_scan,
    csv_overwrite_sink,
    csv_schema_scan,
    cut_lineage,
    job_folder,
    parquet_overwrite_sink,
    read_landed,
    read_table,
    shared_folder,
    spread,
    sql_over_view,
    table_path,
    text_scan,
)
from spendscope.sources.schemas import SchemaMismatch, bind_schema

__all__ = [
    "SchemaMismatch",
    "as_text",
    "bind_schema",
    "csv_header_scan",
    "csv_inferred_scan",
    "csv_overwrite_sink",
    "csv_schema_scan",
    "cut_lineage",
    "job_folder",
    "parquet_overwrite_sink",
    "read_landed",
    "read_table",
    "shared_folder",
    "spread",
    "sql_over_view",
    "table_path",
    "text_scan",
]
