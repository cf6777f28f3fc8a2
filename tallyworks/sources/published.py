"""Published tables: readers find the last complete write, whatever happens to the next one.

A published table is a folder. Each write puts its rows into a new folder below ``parts``; only then is a small state
file saved that lists the parts which make up the table now. A write that fails saves no state, so the table stays as
it was, and a reader that has begun keeps its files. A table written whole has one part; a table kept by day or by batch
has one part for each, so a write replaces or adds only its own.

One writer at a time: two that save the same state number at once are told apart by an error. Nothing is deleted here.
``unused_folders`` lists what no reader needs any more, for the storage's own clean-up.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


FILE_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class TableState:
    """``parts`` maps a part's name to its folder and size; ``notes`` hold what a job must remember together with the rows."""

    parts: dict[str, list] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    number: int = 0


@dataclass(frozen=True)
class Written:
    parts: dict[str, list]
    rows: int

    @property
    def bytes(self) -> int:
        return sum(size for _, size in self.parts.values())


class PublishedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _storage(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _names(self, folder: str) -> list[str]:
        storage, path = self._storage(folder)
        return sorted(f.getPath().getName() for f in storage.listStatus(path)) if storage.exists(path) else []

    def state(self) -> TableState:
        """The parts of the last complete write; none if nothing was published yet."""
        saved = [n for n in self._names("states") if n.endswith(".json")]
        if not saved:
            return TableState()
        storage, path = self._storage(f"states/{saved[-1]}")
        stream = storage.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return TableState(**json.loads(text), number=int(saved[-1].removesuffix(".json")))

    def save(self, before: TableState, parts: dict[str, list], notes: dict | None = None) -> None:
        """Make ``parts`` the table's content. ``before`` is the state that the writer started from."""
        storage, final = self._storage(f"states/{before.number + 1:012d}.json")
        _, draft = self._storage(f"states/{uuid.uuid4().hex}.draft")
        text = json.dumps({"parts": parts, "notes": before.notes if notes is None else notes})
        stream = storage.create(draft, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()
        if storage.exists(final) or not storage.rename(draft, final):
            raise RuntimeError(f"another writer has changed {self.path}")

    def write(self, rows: DataFrame, name: str = "all", by: Column | None = None) -> Written:
        """Write rows into new folders without publishing them: one part, or one for every value of ``by``.

        Counts the rows in the same pass. ``by`` is for few values, such as the days of a refresh window.
        """
        folder = f"parts/{uuid.uuid4().hex}"
        seen = Observation()
        if by is not None:
            rows = rows.withColumn("__part", F.coalesce(by.cast("string"), F.lit("none"))).hint("rebalance", F.col("__part"))
        values = F.collect_set("__part") if by is not None else F.array().cast("array<string>")
        rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"), values.alias("names"))
        writer = rows.write.mode("errorifexists").option("compression", "snappy")
        (writer.partitionBy("__part") if by is not None else writer).parquet(f"{self.path}/{folder}")
        found = seen.get
        folders = {name: folder} if by is None else {n: f"{folder}/__part={n}" for n in sorted(found["names"] or [])}
        return Written({n: [f, self._bytes(f)] for n, f in folders.items()}, int(found["rows"]))

    def _bytes(self, folder: str) -> int:
        storage, path = self._storage(folder)
        return int(storage.getContentSummary(path).getLength())

    def replace(self, rows: DataFrame) -> Written:
        """Publish these rows as the whole table. Without rows the table stays as it is."""
        before = self.state()
        done = self.write(rows)
        if done.rows:
            self.save(before, done.parts)
        return done

    def read(self, schema: T.StructType | None = None, only: Callable[[str], bool] | None = None) -> DataFrame:
        """The table's rows now, or those of the parts whose names pass ``only``. Columns that a part lacks are NULL if
        ``schema`` names them."""
        folders = [f"{self.path}/{folder}" for name, (folder, _) in self.state().parts.items() if only is None or only(name)]
        if not folders:
            if schema is None:
                raise FileNotFoundError(f"nothing was published at {self.path}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*folders)

    def merge_small_parts(self, schema: T.StructType, after_parts: int = 24, file_bytes: int = FILE_BYTES) -> None:
        """Rewrite the parts below ``file_bytes`` as one, in files of about that size, once there are ``after_parts`` of them.

        The new part and the end of the old ones are saved at once, so readers see every row once at any time.
        """
        before = self.state()
        small = {name: size for name, (_, size) in before.parts.items() if size < file_bytes}
        if len(small) < after_parts:
            return
        files = -(-sum(small.values()) // file_bytes)
        merged = self.write(self.read(schema, only=small.__contains__).coalesce(files), name=list(small)[-1])
        self.save(before, {n: part for n, part in before.parts.items() if n not in small} | merged.parts)

    def unused_folders(self) -> list[str]:
        """Folders of earlier or failed writes that hold no rows of the table any more."""
        used = {folder.split("/")[1] for folder, _ in self.state().parts.values()}
        return [f"{self.path}/parts/{name}" for name in self._names("parts") if name not in used]
