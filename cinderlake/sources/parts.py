"""Parquet tables whose parts (a year, a range of ids, a load) are replaced one by one.

Every write goes to a new folder, and a small list names the folder that holds each part. A new
list takes effect when its file gets its name, in one step. So readers always find a whole table,
old or new; a stopped write changes nothing, and parts that a write doesn't touch keep their files.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class PartedTable:
    """The table in folder ``path``, for one writer at a time and any number of readers.

    Folders that no list names any more stay until their owner deletes them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._store = self._at("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop.Path(f"{self.path}/{name}" if name else self.path)

    def _newest(self) -> int:
        """Number of the list in force, 0 if the table doesn't exist."""
        lists = self._at("_lists")
        names = [file.getPath().getName() for file in self._store.listStatus(lists)] if self._store.exists(lists) else []
        return max((int(name) for name in names if name.isdigit()), default=0)

    def _list(self) -> dict:
        stream = self._store.open(self._at(f"_lists/{self._newest()}"))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def exists(self) -> bool:
        return self._newest() > 0

    def parts(self) -> dict[str, str]:
        """Folder of each part, by the part's name, such as year=2019."""
        return self._list()["parts"] if self.exists() else {}

    def read(self, parts: Column | None = None) -> DataFrame:
        """The table, or those of its parts that meet a condition on the column it is parted by."""
        found = self._list()
        schema = StructType.fromJson(found["schema"])
        if not found["parts"]:
            rows = self.spark.createDataFrame([], schema)
        else:
            rows = self.spark.read.schema(schema).option("basePath", self.path).parquet(*[f"{self.path}/{folder}" for folder in found["parts"].values()])
        return (rows if parts is None else rows.where(parts)).select(found["columns"])

    def replace(self, rows: DataFrame, by: str | None = None, value: Column | None = None, others_stay: bool = False) -> None:
        """Write ``rows`` as the table, parted by a column of theirs or by the further column ``value``.

        With ``others_stay``, only the parts that ``rows`` fall in are replaced. ``rows`` may come from this table.
        """
        by = by or "part"
        value = F.lit(0) if value is None and by not in rows.columns else value
        parted = rows if value is None else rows.withColumn(by, value)
        folder = f"run={uuid.uuid4().hex}"
        parted.write.partitionBy(by).parquet(f"{self.path}/{folder}")
        names = [s.getPath().getName() for s in self._store.listStatus(self._at(folder)) if s.isDirectory()]
        parts = (self.parts() if others_stay else {}) | {name: f"{folder}/{name}" for name in names if name.startswith(f"{by}=")}
        # A column called run marks the folders, and hidden columns are left out when reading.
        text = json.dumps({"columns": rows.columns, "schema": parted.schema.jsonValue(), "parts": parts})
        number, new = self._newest() + 1, self._at(f"_lists/{folder}")
        stream = self._store.create(new)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._store.exists(self._at(f"_lists/{number}")) or not self._store.rename(new, self._at(f"_lists/{number}")):
            raise OSError(f"another writer has changed {self.path}")
