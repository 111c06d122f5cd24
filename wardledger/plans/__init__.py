"""Runnable jobs: read the tables, run reports, write snapshots, restores and exports."""
