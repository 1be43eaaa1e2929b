"""Structured Streaming forms of the loads: tables and folders read as
streams, checkpointed, with idempotent replacement by source file."""
