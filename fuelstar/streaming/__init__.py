"""Incremental versions of the cleaning, the price reports and the file ingest.

All use Structured Streaming with a file source over a landing folder: each
new file is read once (the source keeps its own log in the checkpoint), and
``trigger(availableNow=True)`` lets a scheduled job process what has landed
and stop.  State lives in the checkpoint folder, so a restarted job resumes
where it stopped.
"""

__all__ = []
