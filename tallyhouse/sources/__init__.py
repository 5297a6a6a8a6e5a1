"""Sources and sinks: the XML inbox, record feeds, stored tables and relational databases."""
