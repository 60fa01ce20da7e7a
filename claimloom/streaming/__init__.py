"""Structured Streaming jobs over incoming Parquet files.

Claims can arrive months late and none may be dropped, so no job sets a watermark. Instead, state is
limited to a few numbers per output row. Each job resumes from its checkpoint and writes
idempotently, so replaying a micro-batch has no effect.
"""
