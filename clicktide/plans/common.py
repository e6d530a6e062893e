"""Shared helpers of the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.session import configure
from clicktide.sources.tables import read_table


class Tables:
    """Typed access to the tables under one folder, with the session pinned to UTC."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

