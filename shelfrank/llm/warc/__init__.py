"""Web archives (WARC, ISO 28500) with one gzip member per record.

`records` implements the record format, and `archives` reads and writes folders of WARC files with Spark.
"""

from shelfrank.llm.warc.archives import read_archives, restore_payloads, write_archives

__all__ = ["read_archives", "restore_payloads", "write_archives"]
