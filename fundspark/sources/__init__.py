"""Raw table registry, readers, feed parsing and file sinks."""

from fundspark.sources.raw import RAW_SCHEMAS, RAW_TABLES, read_raw

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "read_raw"]
