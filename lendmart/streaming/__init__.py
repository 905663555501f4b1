"""Structured Streaming jobs that keep tables up to date as feed files arrive.

No job sets a watermark: late data is never dropped, so state grows with the range of months and is
stored on disk. Each job returns its running query. Batch writes are idempotent, so restarting from
the same checkpoint neither loses nor duplicates rows.
"""
