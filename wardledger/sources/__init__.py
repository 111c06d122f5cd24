"""Readers and writers: typed tables, database dumps, snapshots, JDBC and report sinks."""
