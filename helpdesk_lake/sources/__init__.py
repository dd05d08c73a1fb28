"""Sources and sinks: landed pages, the nested feed, stored tables, the live API."""
