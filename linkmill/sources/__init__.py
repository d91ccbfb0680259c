"""Schemas, readers, writers and the published-table store."""
