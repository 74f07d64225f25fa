"""Sources and sinks: raw tables, workbook scans and the versioned table store."""
