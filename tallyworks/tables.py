"""Table providers: a callable ``name -> DataFrame`` so the same report runs on Parquet, JDBC or test rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import new_run_folder

TableProvider = Callable[[str], DataFrame]


class ParquetTables:
    """Tables stored as ``<root>/<name>.parquet`` (a file or a folder of files)."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def __call__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


class MappingTables:
    """Tables held in a mapping of name to DataFrame, for hand-built rows."""

    def __init__(self, frames: Mapping[str, DataFrame]):
        self.frames = dict(frames)

    def __call__(self, name: str) -> DataFrame:
        try:
            return self.frames[name]
        except KeyError:
            raise KeyError(f"no table named {name!r}") from None


def written(frame: DataFrame, label: str) -> DataFrame:
    """Write the rows once to the session's shared folder and read them back.

    Later steps then reread a table instead of repeating the work, an executor lost meanwhile costs
    nothing, and the planner knows the table's size when it picks a join.
    """
    path = new_run_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
