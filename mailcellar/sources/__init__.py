"""Sources and sinks for mail data: landing tables, committed tables and individual files."""
