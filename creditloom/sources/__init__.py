"""Readers and writers for tables, CSV deliveries, versions, run logs and scratch space."""
