"""tidemark: a Spark-native data-freshness monitor.

After each load, a monitored table is profiled in one distributed pass (row count, newest
load timestamp, newest business date) and the result is appended to a load log. From that
log, a registry of monitored tables and a working-day calendar, the freshness report grades
every active table OK, WARNING or X against its cadence code.

Subpackages:
    functions  column expressions: exact elapsed time, UTC calendar parts, text parsing, policy
    sources    declared table schemas, readers, writers and the job workspace
    operators  DataFrame-in, DataFrame-out building blocks (registry, profile, log, calendar ...)
    plans      composed reports and jobs (status report, profiling runs, history replays)
    streaming  Structured Streaming jobs over notices, landed rows and the load log
"""

__version__ = "0.1.0"
