"""Write web archives (WARC, ISO 28500) with revisits and read them in parallel without an index."""

from tripmill.llm.warc.reader import read_warc, resolve_revisits
from tripmill.llm.warc.writer import write_warc

__all__ = ["read_warc", "resolve_revisits", "write_warc"]
