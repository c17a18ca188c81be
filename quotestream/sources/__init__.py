"""Readers and writers at the edges: tables, topic, JDBC, HTTP, console."""
