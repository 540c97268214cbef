"""Structured Streaming jobs that incrementally update tables as raw rows arrive.

Filings can arrive years late and must all be counted, so there are no watermarks and state is never
evicted; it is kept on disk in RocksDB. Each micro-batch emits the updated totals for changed keys
rather than deltas, so replaying a batch after a failure is idempotent.
"""
