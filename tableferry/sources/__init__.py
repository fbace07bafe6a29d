"""Connectors: snapshots, target tables, SQLite files, database tables, workload and report files."""
