"""Readers and writers: CSV, JSON and Avro files, and the per-row callback sink."""
