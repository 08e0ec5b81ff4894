"""Table schemas, readers and writers."""

from sheaf.sources.tables import SCHEMAS, read_table, table_path
from sheaf.sources.sinks import write_table, write_partitioned, append_table

__all__ = ["SCHEMAS", "read_table", "table_path", "write_table", "write_partitioned", "append_table"]
