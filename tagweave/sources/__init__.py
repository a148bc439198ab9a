"""Table sources and sinks: declared-schema reads, versioned writes, appends."""
from tagweave.sources.tables import read_table, read_table_or_empty, table_path
from tagweave.sources.store import (append_rows, publish_version, read_appended, read_current,
                                    stored, write_batch_output)

__all__ = ["read_table", "read_table_or_empty", "table_path", "append_rows",
           "publish_version", "read_appended", "read_current", "write_batch_output",
           "stored"]
