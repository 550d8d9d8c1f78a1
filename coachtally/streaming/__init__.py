"""Structured Streaming jobs that update tables incrementally as files arrive.

Meetings can be entered months late and exports can be redelivered, so no job sets a watermark,
which would drop late data. Streaming aggregations keep one small state row per output row in
RocksDB. Jobs that need the full input history store it in date-partitioned tables rather than the
state store. Each job has its own folder containing its checkpoint (`progress`) and output (`table`).
"""
