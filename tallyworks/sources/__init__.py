"""Sources and sinks: files, the refresh registry, JDBC, SQL and landed report responses."""
