"""Structured Streaming jobs that keep warehouse and report tables current.

Every job reads an append-only folder of Parquet files as a stream, keeps its
progress in a checkpoint folder, and writes either by appending (fact tables,
through the exactly-once file sink) or by upserting updated keys into a keyed
table.  No watermark is set, so late rows are never dropped: they update the
day, month, window or user they belong to.
"""
