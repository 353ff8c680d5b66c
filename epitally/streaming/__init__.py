"""Structured Streaming jobs over live reports and download notifications.

Reports can arrive arbitrarily late and must not be dropped, so there are no watermarks. State is
kept in stored tables partitioned by day or by a hash of the place, and each batch reads, writes and
compacts only the affected partitions.

Each job stores its checkpoint and tables in one target folder. Every write is tagged with its
micro-batch ID, so replaying a batch after a restart is idempotent.
"""
