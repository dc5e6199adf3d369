"""Readers for the raw event table, stored tables and files."""

from stationflow.sources.tables import read_table, scan_event_day

__all__ = ["read_table", "scan_event_day"]
