"""Input tables of a data folder, read with declared schemas.

A folder holds one Parquet dataset per table (``<name>.parquet``, a file or a
folder of files). Reading checks that every required column is present in the
files before applying the declared schema, because a declared schema alone
would silently fill a missing column with NULL.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from roundlog import schema as S


MAX_CHECK_TASKS = 256


class MissingColumnError(ValueError):
    """An input file lacks a column the engine needs."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_columns(spark: SparkSession, path: str, name: str) -> None:
    """Fail when any file at ``path`` lacks a required column of ``name``.

    Only Parquet footers are read, those of a folder with several files in
    tasks. Columns may also come from folder names such as ``run_id=7``.
    """
    data = spark.read.parquet(path)
    required, files = set(S.REQUIRED[name]), data.inputFiles()
    missing = required - set(data.columns)
    if not missing and len(files) > 1:
        listed = spark.createDataFrame(pd.DataFrame({"file": files})).repartition(min(len(files), MAX_CHECK_TASKS))
        lacking = listed.mapInPandas(partial(_missing_columns, required), "file string, missing array<string>")
        found = lacking.orderBy("file").first()
        if found:
            path, missing = found
    if missing:
        raise MissingColumnError(f"{name} at {path} lacks required columns {sorted(missing)}")


def _missing_columns(required: set[str], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for file in batch["file"]:
            files, place = fs.FileSystem.from_uri(file)
            with files.open_input_file(place) as f:
                held = {*pq.read_schema(f).names, *(part.split("=")[0] for part in file.split("/") if "=" in part)}
            if not required <= held:
                rows.append((file, sorted(required - held)))
        yield pd.DataFrame(rows, columns=["file", "missing"])


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` with its declared schema."""
    path = table_path(data_dir, name)
    if check:
        check_columns(spark, path, name)
    return spark.read.schema(S.TABLES[name]).parquet(path)


class Tables:
    """Lazy access to the input tables of one data folder.

    Each attribute is a fresh DataFrame over the folder; nothing is cached, so
    Catalyst prunes columns and pushes filters into each scan separately.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._checked: set[str] = set()

    def _read(self, name: str) -> DataFrame:
        check = name not in self._checked
        df = read_table(self.spark, self.data_dir, name, check=check)
        self._checked.add(name)
        return df

    @property
    def game_rounds(self) -> DataFrame:
        return self._read("game_rounds")

    @property
    def players(self) -> DataFrame:
        return self._read("players")

    @property
    def payoffs(self) -> DataFrame:
        return self._read("payoffs")

    @property
    def runs(self) -> DataFrame:
        return self._read("runs")

    @property
    def run_roster(self) -> DataFrame:
        return self._read("run_roster")

    @property
    def model_replies(self) -> DataFrame:
        return self._read("model_replies")
