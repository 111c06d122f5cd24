"""Incrementally maintained versions of the daily and monthly reports."""
