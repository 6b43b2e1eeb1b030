"""Structured Streaming jobs.

Each job streams the files of one source table, maintains its result in the ``Store`` at ``output``, and
returns that result when the stream terminates. Rerunning on the same store resumes from where it stopped.
The other tables are read as static snapshots at the start of a run.

Rows can arrive weeks late and must still count towards payouts, so these jobs do not use watermarks.
Spark's state store holds only aggregates whose keys are bounded by the calendar and the registry.
Per-transfer and per-account state is persisted in tables instead.
"""
