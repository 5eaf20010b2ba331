"""tidemark: turn repeated extracts of nested JSON records into clean, merged Spark tables.

The library lands paged API records as JSONL, keeps the raw payloads in a bronze table,
normalises them into typed silver tables from declarative specs, keeps every table current
with deterministic deduplication and newer-wins merges, and builds a star schema and
funding analytics on top. Everything is expressed with the DataFrame, Spark SQL and
Structured Streaming APIs so Catalyst plans the work.
"""

__version__ = "0.1.0"
