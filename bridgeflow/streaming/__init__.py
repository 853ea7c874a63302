"""Structured Streaming jobs that keep stored tables consistent with their batch counterparts.

Rows can arrive weeks late and must not be dropped, so no job sets a watermark. State is kept on
disk, in the RocksDB state store or in stored tables. Every micro-batch ends with idempotent merges
by key, so restarting from a checkpoint neither loses nor duplicates rows.
"""
