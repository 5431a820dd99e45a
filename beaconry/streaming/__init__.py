"""Structured Streaming jobs that incrementally update stored tables.

Most keep their state in the tables themselves, so work on a hot key is distributed as in the batch jobs,
whose code they share. Alerts and feed health need timeouts, so they use Spark's state store and a
watermark. No job drops late data. Each table records its last committed micro-batch, which makes
replays idempotent.

Every job takes the warehouse and a streaming DataFrame and returns the running query. It processes the
available data and stops, or keeps running if ``every`` specifies a trigger interval. It builds its
tables from scratch and owns them, so the batch jobs do not write to them.
"""
