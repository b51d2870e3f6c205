"""tripwire: behavioural rule matching over device events, built on Spark.

A rule names a trigger event, profile tags the device must carry, actions the
device must have done at least N times, and actions it must have done in
order.  The library answers, for every trigger event, whether all of that held
as of that moment, over archived tables (batch) and over a live topic
(Structured Streaming), together with the ingestion, profile, summary and
reporting jobs around it.

Subpackages:
    functions  column expressions: atom predicates, ranges, condition keys
    sources    reading, cleaning, ingesting and writing the tables
    operators  condition tables and the windowed running-state engine
    plans      whole jobs: rule evaluation, summaries, reports
    streaming  micro-batch and stateful stream jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
