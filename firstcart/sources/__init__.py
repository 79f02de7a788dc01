"""Campaign sources and sinks: tables, databases, workbooks, the registry and exports."""
