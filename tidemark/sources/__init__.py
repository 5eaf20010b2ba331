"""Sources and sinks: lake tables, landing files and the paged grant search API."""
