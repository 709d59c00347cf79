"""Order analytics for an online-shop order feed, built on Spark DataFrames.

The package turns the raw order topic (JSON payloads), the live document
store and its JSON archives into typed orders, a star schema, KPIs, data
quality reports and lifecycle jobs (archiving, merging, resuming consumers),
in batch and as Structured Streaming jobs.

Sub-packages:

* ``functions`` -- column expressions: payload decoding, the order schema,
  event-time reading, exact money sums and KPI formatting.
* ``sources``   -- explicit-schema readers of the raw tables and a replay
  helper that feeds an archived topic dump to a file stream.
* ``operators`` -- DataFrame -> DataFrame jobs (parsing, star schema, KPIs,
  trends, quality and reconciliation reports).
* ``plans``     -- jobs that write: archive snapshots and moves, store
  merge, consumer resume, the scheduled KPI job.
* ``streaming`` -- Structured Streaming jobs over the order topic.
"""

from shopstream.session import ensure_session, work_dir

__all__ = ["ensure_session", "work_dir"]
