"""Structured Streaming jobs that update stored tables as Parquet files land in an input directory.

Rows may arrive out of order, months late and more than once, so no job uses a watermark. Batch
writes are idempotent, so replaying a batch after a restart is safe. The state store holds only
keys and counts. Each micro-batch reads only the parts of its stores that it affects.
"""
