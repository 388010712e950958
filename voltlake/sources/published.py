"""Tables whose current state is switched in one atomic step.

A job that overwrites a table while it reads it, or that stops halfway through
an overwrite, can lose rows.  Here every write goes to a new folder, and a
small numbered state file names the folders that make up the table.  Publishing
creates the next state file by a rename: readers see the table before or after
it, never between.  Two jobs that publish at once can't undo each other's work;
the later one fails.

Folders that no state names any more stay where they are for readers that began
earlier; a retention rule of the storage removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from voltlake.sources import sinks

_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the folder of a null partition value


class PublishedTable:
    """A table under ``path``, whole or in partitions that are replaced by themselves.

    ``parts`` are the partition columns; partitions are replaced by the first of
    them.  With ``buckets``, files are clustered by ``key`` and sorted by
    ``order``.
    ``notes`` is a small dictionary that is published together with the rows.
    """

    def __init__(self, spark: SparkSession, path: str, parts: Sequence[str] = (), *, buckets: int = 0,
                 key: str = "vin", order: Sequence[str] = ("vin", "collect_time")):
        self.spark, self.path, self.parts = spark, path.rstrip("/"), tuple(parts)
        self.buckets, self.key, self.order = buckets, key, tuple(order)
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._files = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.refresh()

    def _path(self, name: str):
        return self._hadoop.Path(f"{self.path}/{name}" if name else self.path)

    def _names(self, folder: str) -> list[str]:
        at = self._path(folder)
        return [entry.getPath().getName() for entry in self._files.listStatus(at)] if self._files.exists(at) else []

    def refresh(self) -> None:
        """See what other jobs have published."""
        numbers = [int(name.removesuffix(".json")) for name in self._names("states") if name.endswith(".json") and name[0] != "."]
        self.number = max(numbers, default=0)
        self.schema, self.folders, self.notes = None, {}, {}
        if self.number:
            stream = self._files.open(self._path(f"states/{self.number:08d}.json"))
            state = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()
            self.schema, self.folders, self.notes = StructType.fromJson(state["schema"]), state["folders"], state["notes"]

    def read(self, by_bucket: bool = False) -> DataFrame | None:
        """The current rows, or nothing if the table was never published.

        ``by_bucket`` spares joins and windows on the key their shuffle, at the
        price of one task per bucket; that suits some days, not the whole history.
        """
        if self.schema is None:
            return None
        paths = [f"{self.path}/rows/{folder}/{part}".rstrip("/") for part, folders in sorted(self.folders.items()) for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        if by_bucket:
            return self.spark.table(self._bucketed_table())
        reader = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/rows")
        return reader.parquet(*paths).select(self.schema.names)

    def _bucketed_table(self) -> str:
        """A catalog table over the current folders; only there does Spark know of buckets."""
        name = f"published_{uuid.uuid5(uuid.NAMESPACE_URL, self.path).hex}_{self.number}"
        if not self.spark.catalog.tableExists(name):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({self.parts[0]}) CLUSTERED BY ({self.key}) "
                           f"SORTED BY ({', '.join(self.order)}) INTO {self.buckets} BUCKETS LOCATION '{self.path}/rows'")
            spots = " ".join(f"PARTITION ({self.parts[0]}='{part.split('=', 1)[1]}') LOCATION '{self.path}/rows/{folders[0]}/{part}'"
                             for part, folders in self.folders.items())
            self.spark.sql(f"ALTER TABLE {name} ADD {spots}")
        return name

    def _write(self, df: DataFrame, folder: str) -> None:
        target = f"{self.path}/rows/{folder}"
        if self.buckets:
            name = f"bucketed_{uuid.uuid4().hex}"
            sinks.write_bucketed(df, name, self.buckets, key=self.key, sort_by=self.order, partition_cols=self.parts, path=target)
            self.spark.sql(f"DROP TABLE {name}")  # an external table: its files stay
        elif self.parts:
            sinks.write_partitions(df, target, self.parts)
        else:
            df.write.parquet(target)

    def publish(self, df: DataFrame, replaced: Iterable[str | None] | None = None, *, add: bool = False,
                notes: dict | None = None) -> DataFrame:
        """Write ``df`` and make it part of the table; returns the table.

        Without ``replaced`` and ``add`` it becomes the whole table.  With
        ``replaced``, the partitions of these values and those of ``df`` are
        replaced and the others kept.  With ``add``, its rows join those there.
        """
        folder = f"v={uuid.uuid4().hex}"
        self._write(df, folder)
        made = {name: [folder] for name in self._names(f"rows/{folder}") if "=" in name} if self.parts else {"": [folder]}
        if add:
            folders = self.folders | {part: self.folders.get(part, []) + new for part, new in made.items()}
        elif replaced is not None:
            gone = {f"{self.parts[0]}={_NO_VALUE if value is None else value}" for value in replaced}
            folders = {part: old for part, old in self.folders.items() if part not in gone} | made
        else:
            folders = made
        self._switch({"schema": json.loads(df.schema.json()), "folders": folders, "notes": self.notes if notes is None else notes})
        return self.read()

    def _switch(self, state: dict) -> None:
        draft, final = self._path(f"states/.{uuid.uuid4().hex}"), self._path(f"states/{self.number + 1:08d}.json")
        out = self._files.create(draft, False)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"another job has published {self.path} in the meantime")
        self.refresh()
