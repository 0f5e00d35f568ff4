"""Table-wide operators: functions from DataFrame to DataFrame (or to a dict of
DataFrames for operators with several outputs).

* :mod:`.scan` - the two-level ordered scan (running aggregates that split hot keys)
* :mod:`.running` - per-key running operators and count windows
* :mod:`.event_time` - watermarks, lateness, allowed lateness, timers
* :mod:`.windows` - processing-time windows, sessions, top-N, user logic per window
* :mod:`.joins` - equi, window, interval and as-of joins
* :mod:`.text` - tokens and word counts
* :mod:`.transforms` - projection, filter, routing, unions, parsing, metrics
* :mod:`.partitioning` - explicit repartitioning
* :mod:`.process` - user logic with per-key state
* :mod:`.sql` - SQL over views and declared sink tables
"""
