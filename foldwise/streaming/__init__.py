"""Structured Streaming helpers that upsert file streams into keyed tables and resume after restarts."""
