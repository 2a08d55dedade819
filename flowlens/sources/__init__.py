"""Readers and writers: the record and line tables, raw text exports, sinks."""

from flowlens.sources.tables import (
    read_table, read_records, read_lines, read_service_catalog, read_attack_classes,
    read_embeddings,
)
from flowlens.sources.lines import (
    classify_lines, typed_lines, rejected_lines, line_quality, raw_labels,
)
from flowlens.sources.sinks import write_table, write_text
from flowlens.sources.text_files import read_series, read_text_lines

__all__ = [
    "read_table", "read_records", "read_lines", "read_service_catalog",
    "read_attack_classes", "read_embeddings", "read_series", "read_text_lines",
    "classify_lines",
    "typed_lines", "rejected_lines", "line_quality", "raw_labels", "write_table",
    "write_text",
]
