"""Sources and sinks: landed files, layer tables, reports and the paged REST endpoint."""
