"""Structured Streaming jobs over directories of Parquet files.

Each job takes input paths and one output directory, which also holds its checkpoint, and returns the running query.
Restarting with the same directory resumes from the checkpoint. No watermark is set, because duplicates and
corrections may arrive arbitrarily late; the resulting state is stored off-heap in RocksDB.
"""

from glyphmill.streaming.files import Pace

__all__ = ["Pace"]
