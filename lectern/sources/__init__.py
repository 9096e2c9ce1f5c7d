"""Sources and sinks: CSV import and export, the table catalog and caller SQL."""
