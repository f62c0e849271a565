"""Readers and writers: input tables, the partitioned lake, exports and JDBC."""
