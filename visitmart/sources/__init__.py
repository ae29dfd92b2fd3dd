"""Sources and sinks: tables, topics, partitioned event datasets, snapshots and relational databases."""
