"""Ingestion of raw inbound records: validation, loads, merges and quarantine."""
