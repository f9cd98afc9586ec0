"""Structured Streaming forms of the incremental models.

The first two jobs read raw click-event files as they arrive, keep one aggregate row
per key in Spark's checkpointed state store (late rows are never dropped,
so there is no watermark), and append the changed rows of every micro-batch
to a stored table, of which readers take the newest row per key.  A restart
resumes from the checkpoint without losing or double-counting rows;
``compact`` keeps reads short.  The third keeps visitor sessions that late
events may extend, open or join.
"""

from shopflow.streaming.jobs import compact, stream_first_last_seen, stream_session_facts
from shopflow.streaming.sessions import stream_sessionize_events

__all__ = ["compact", "stream_first_last_seen", "stream_session_facts", "stream_sessionize_events"]
