"""The layers of one data folder as lazily built DataFrames.

``RoundLog`` wires the operators together: raw rows are flagged, resolved
into clean rounds, scored, enriched into bronze and flagged into silver. Each
property returns a new DataFrame; nothing is collected or cached, so every
report lets Catalyst prune what it does not use (a leaderboard never joins
the run or roster tables, for instance).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roundlog.operators import cleaning, scoring
from roundlog.sources.tables import Tables


class RoundLog:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)

    # raw and quarantine
    @property
    def raw(self) -> DataFrame:
        return self.tables.game_rounds

    @cached_property
    def n_rows(self) -> int:
        """Rows of the raw log, which Spark counts from the footers of its files."""
        return self.raw.count()

    @property
    def flagged(self) -> DataFrame:
        return cleaning.flag_rounds(self.raw, self.tables.players)

    @property
    def quarantine(self) -> DataFrame:
        return cleaning.validate_rounds(self.raw, self.tables.players)

    @property
    def valid(self) -> DataFrame:
        return cleaning.valid_rounds(self.raw, self.tables.players)

    # clean rounds
    @property
    def clean(self) -> DataFrame:
        """The clean rounds with all raw columns, src_file of the kept row included."""
        return cleaning.resolve(self.valid, n_rows=self.n_rows)

    @property
    def rounds(self) -> DataFrame:
        """The clean rounds without src_file, for reports that only need moves and times."""
        return cleaning.resolve(self.valid, keep_source=False, n_rows=self.n_rows)

    @property
    def scored(self) -> DataFrame:
        """Clean rounds with payoff_1 and payoff_2 (no run context)."""
        return scoring.score_moves(self.rounds, self.tables.payoffs)

    @property
    def bronze(self) -> DataFrame:
        t = self.tables
        return scoring.to_bronze(self.rounds, t.payoffs, t.runs, t.run_roster)

    @property
    def silver(self) -> DataFrame:
        return scoring.to_silver(self.bronze)

    @property
    def seats(self) -> DataFrame:
        """Seat rows of the bronze layer: one row per player per clean round."""
        return scoring.seats(self.bronze)
