"""roundlog: Spark analytics over logs of repeated two-player cooperate/defect games.

The raw round log (one row per logged round, possibly dirty, repeated or
restarted) is validated and deduplicated into clean rounds, scored into the
bronze layer, flagged into silver, and summarised into report tables. Every
step is a DataFrame transformation built from Spark's built-in functions, so
Catalyst plans it and the work runs partitioned on the executors.
"""

__version__ = "0.1.0"
