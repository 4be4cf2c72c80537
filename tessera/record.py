"""The load record: numbered entries, each created by exactly one writer.

Every entry is a small JSON file named by its number. Besides what a step did, it
holds the whole state of the warehouse after it: the folders that each table consists of.
The newest entry is therefore all that a reader needs, and writing one entry
switches any number of tables in one step.

A new entry is written aside and then renamed to its number, which fails if
another writer took it. HDFS renames atomically. On a store without atomic
renames, let only one application load at a time.
"""

from __future__ import annotations

import datetime as _dt
import json
import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

ENTRY_SCHEMA = ("number bigint, generation int, run_id string, layer string, table_name string, status string, "
                "rows bigint, seconds double, error string, error_code string, error_state string, "
                "finished_at timestamp, folders array<string>, tables map<string, array<string>>")

#: Threads of one application take turns, since local disks have no atomic rename.
_WRITING = threading.Lock()


class LoadRecord:
    """The entries under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        path = self._hadoop.Path(folder)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._files.mkdirs(path)
        self._last = 0

    def _path(self, number: int):
        return self._hadoop.Path(f"{self.folder}/{number:012d}.json")

    def last_number(self) -> int:
        """Number of the newest entry, 0 if there is none. Numbers have no gaps, so a few looks find it."""
        low, step = self._last, 1
        while self._files.exists(self._path(low + step)):
            low, step = low + step, step * 2
        while step > 1:
            step //= 2
            if self._files.exists(self._path(low + step)):
                low += step
        self._last = low
        return low

    def entry(self, number: int | None = None) -> dict:
        """One entry, by default the newest; without any, an empty state."""
        number = self.last_number() if number is None else number
        if not number:
            return {"number": 0, "generation": 0, "tables": {}}
        stream = self._files.open(self._path(number))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def append(self, entry: dict, number: int) -> bool:
        """Write ``entry`` under ``number``; False if another writer was first."""
        finished = _dt.datetime.now(_dt.timezone.utc).isoformat(timespec="microseconds")
        text = json.dumps({**entry, "number": number, "finished_at": finished}, ensure_ascii=False)
        aside = self._hadoop.Path(f"{self.folder}/.{uuid.uuid4().hex}")
        stream = self._files.create(aside, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        context = self._hadoop.FileContext.getFileContext(self._files.getUri(), self.spark._jsc.hadoopConfiguration())
        keep_existing = self.spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        try:
            with _WRITING:
                context.rename(self._files.makeQualified(aside), self._files.makeQualified(self._path(number)), keep_existing)
            return True
        except Py4JJavaError as exc:
            self._files.delete(aside, False)
            if exc.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
                raise
            return False

    def entries(self) -> DataFrame:
        """Every entry as a row."""
        return self.spark.read.schema(ENTRY_SCHEMA).json(self.folder)
