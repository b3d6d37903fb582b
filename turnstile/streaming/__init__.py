"""Continuous versions of the ingestion and feature jobs (Structured Streaming)."""
