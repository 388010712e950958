"""voltlake: a Spark warehouse for electric-vehicle quality and safety data.

Raw telemetry, event logs, database change feeds and daily master-data
snapshots go in; versioned dimensions, cleaned fact tables, daily summaries,
fleet indicators and a daily safety report come out.  Every job is a plain
function over Spark DataFrames, so Catalyst plans the whole chain and the
work is spread over the cluster by vehicle, station or ticket key.

Packages:

* ``sources``   - readers and writers (parquet tables, JSON logs, change feeds,
                  partition registration, JDBC import and export, archiving).
* ``functions`` - column expressions: unit decoding, labels, keys, array stats.
* ``operators`` - general operators: point-in-time joins, SCD2 merges,
                  latest-row merges, ordered windows split for hot keys,
                  streaks and peak concurrency.
* ``plans``     - the warehouse jobs: dimensions, facts, summaries, indicators,
                  the daily report and the day runner.
* ``streaming`` - Structured Streaming landing and continuous facts.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
