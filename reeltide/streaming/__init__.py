"""Structured Streaming jobs over directories of incoming Parquet files.

Crawled rows can arrive weeks late and must not be dropped, so no job uses a watermark. Per-review
state is kept in tables rather than the state store, so it can grow without slowing the stream.
"""
