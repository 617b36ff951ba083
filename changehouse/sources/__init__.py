"""Sources and sinks: input tables, landed files, versioned warehouse tables and capture."""

from changehouse.sources.tables import read_table

__all__ = ["read_table"]
