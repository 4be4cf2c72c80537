"""Stored layers of the warehouse: raw (bronze), clean (silver) and star
schema (gold) tables as Parquet under one root folder.

Files are never changed in place.  Every step writes new folders and then adds one
entry to the load record (:mod:`tessera.record`), which names the folders that each table
consists of from now on.  So a step shows completely or not at all, one entry can switch
several tables together, a failed step leaves everything as it was, and any earlier
state whose files are still there can be restored.  Tables with keys that deliveries update are
cut into buckets by key, so an update writes only the buckets it touches.  Files are compressed
with zstd: they take less storage, and Spark, which goes by file size, broadcasts larger dimensions.

Readers use :meth:`Warehouse.table` or the names in the session catalog, which follow the record.
"""

from __future__ import annotations

import datetime as _dt
import re
import time
import uuid
from collections.abc import Callable, Iterable

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera import functions as fx
from tessera import schemas
from tessera.record import LoadRecord

LAYERS = ("bronze", "silver", "gold")

BUCKET = "bucket"

#: What the rows of a bucketed table are dealt by.
BUCKET_KEYS: dict[tuple[str, str], Callable[[], list[Column]]] = {
    ("bronze", "crm_cust_info"): lambda: [F.col("cst_id")],
    ("silver", "crm_cust_info"): lambda: [F.col("cst_id")],
    ("bronze", "crm_prd_info"): lambda: fx.raw_product_key("prd_key"),
    ("silver", "crm_prd_info"): lambda: [fx.fold("cat_id"), fx.fold("prd_key")],
}

#: SQL state of an error that names none of its own.
GENERAL_ERROR = "HY000"


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class StepFailed(RuntimeError):
    """A load step failed; the record holds its error and the old tables are kept."""


class Conflict(StepFailed):
    """Another load changed the same rows meanwhile; this one changed nothing and can be repeated."""


def bucket_of(folder: str) -> str | None:
    """The bucket that a folder of a bucketed table holds; None if it may hold all."""
    found = re.search(rf"/{BUCKET}=([^/]+)$", folder)
    return found[1] if found else None


class Warehouse:
    """The stored layers under ``root``.  ``prefix`` is prepended to the layer
    namespaces (``bronze``, ``silver``, ``gold``) so that several warehouses
    can share one catalog.  New bucketed tables get ``buckets`` buckets; choose as many as
    keep one at some hundred megabytes."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "", reset: bool = False, buckets: int = 32):
        """Open the warehouse under ``root``, creating the three layer
        namespaces if needed.  ``reset`` discards what the warehouse held: tables,
        log entries and accepted deliveries belong to a generation, and a new one
        starts.  Files of earlier generations stay until an operator deletes them."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.buckets = buckets
        self.record = LoadRecord(spark, f"{self.root}/_log")
        self._written: list[str] = []
        if reset:
            for layer in LAYERS:
                spark.sql(f"DROP DATABASE IF EXISTS {self.namespace(layer)} CASCADE")
        for layer in LAYERS:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace(layer)} "
                      f"LOCATION '{self.root}/_catalog/{layer}'")
        state = self.state()
        while (reset or not state["number"]) and not self.record.append(
                {"generation": state["generation"] + 1, "run_id": "", "status": "reset", "tables": {}}, state["number"] + 1):
            state = self.state()

    # Names and folders.

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.namespace(layer)}.{table}"

    def state(self, number: int | None = None) -> dict:
        """The record's newest entry, or the one with that number. ``tables`` are the folders of each table."""
        return self.record.entry(number)

    def folders(self, layer: str, table: str, state: dict | None = None, buckets: Iterable[str] | None = None) -> list[str]:
        """The folders of a table, or of the given buckets only."""
        found = (state or self.state())["tables"].get(f"{layer}.{table}", [])
        if buckets is None:
            return found
        wanted = set(buckets)
        counts = {b.split("-of-")[1] for b in wanted}
        # A folder that is cut up in another way, or not at all, may hold rows of any bucket.
        return [f for f in found if not (b := bucket_of(f)) or b in wanted or b.split("-of-")[1] not in counts]

    def read_folders(self, layer: str, table: str, folders: list[str], extra: str = "") -> DataFrame:
        """Rows of some of a table's folders, with columns declared in ``extra`` before its own."""
        schema = extra + schemas.LAYERS[layer][table]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{f}" for f in folders])

    def table(self, layer: str, table: str, state: dict | None = None) -> DataFrame:
        """A table as the record describes it now, or as it was in ``state``."""
        return self.read_folders(layer, table, self.folders(layer, table, state))

    def exists(self, layer: str, table: str) -> bool:
        return f"{layer}.{table}" in self.state()["tables"]

    def create_layer_tables(self, run_id: str = "empty") -> None:
        """Create every raw and clean table that does not exist yet, empty and
        with its declared schema, so readers find all twelve names."""
        for layer, declared in (("bronze", schemas.RAW), ("silver", schemas.SILVER)):
            for table, ddl in declared.items():
                if not self.exists(layer, table):
                    self.refresh(layer, table, self.spark.createDataFrame([], ddl), run_id)

    def show(self, tables: Iterable[str] | None = None) -> None:
        """Let the catalog names of ``tables`` (default all) read the folders that the record names."""
        state = self.state()
        for key in state["tables"] if tables is None else tables:
            layer, table = key.split(".")
            if layer not in LAYERS:
                continue
            name, folders = self.name(layer, table), state["tables"].get(key)
            if folders is None:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")
                continue
            location = f"{self.root}/{folders[0]}" if len(folders) == 1 else f"{self.root}/{{{','.join(folders)}}}"
            if self.spark.catalog.tableExists(name):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(name)
            else:
                self.spark.sql(f"CREATE TABLE {name} ({schemas.LAYERS[layer][table]}) USING parquet LOCATION '{location}'")

    def attach(self) -> None:
        """Name every stored table in this application's catalog, which starts empty."""
        self.show()

    # Writing.

    def bucket(self, layer: str, table: str, state: dict | None = None) -> Column | None:
        """The bucket of a row, counted as in the stored table; None for a table without buckets."""
        keys = BUCKET_KEYS.get((layer, table))
        if keys is None:
            return None
        stored = [b for b in map(bucket_of, self.folders(layer, table, state)) if b]
        count = int(stored[0].split("-of-")[1]) if stored else self.buckets
        return F.concat(F.pmod(F.xxhash64(*keys()), F.lit(count)).cast("string"), F.lit(f"-of-{count}"))

    def write(self, layer: str, table: str, df: DataFrame, run_id: str, state: dict | None = None) -> tuple[int, list[str]]:
        """Write ``df`` into new folders for ``layer.table``; return (rows, folders).  Readers see them once
        :meth:`commit` says so.  Rows are counted while writing.  On error the record gets
        its cause and :class:`StepFailed` is raised."""
        started = time.monotonic()
        version = f"{layer}/{table}/v={run_id}-{uuid.uuid4().hex[:6]}"
        observed = Observation(version)
        self._written.append(version)
        try:
            bucket = self.bucket(layer, table, state)
            if bucket is not None:
                df = df.withColumn(BUCKET, bucket).hint("rebalance", F.col(BUCKET))
            (df.observe(observed, F.count(F.lit(1)).alias("rows")).write
             .partitionBy(*[] if bucket is None else [BUCKET]).parquet(f"{self.root}/{version}", compression="zstd"))
            folders = [f"{version}/{n}" for n in self._children(version) if n.startswith(f"{BUCKET}=")] or [version]
        except Exception as exc:
            self.fail(exc, run_id, layer, table, started)
        return int(observed.get["rows"]), folders

    def fail(self, exc: Exception, run_id: str, layer: str, table: str, started: float) -> None:
        """Log what made a step fail and raise :class:`StepFailed`."""
        message, code, state = root_cause(exc)
        self.log(run_id, layer, table, "failed", None, time.monotonic() - started, message, code, state)
        raise StepFailed(f"{layer}.{table}: {message}") from exc

    def commit(self, base: dict, run_id: str, replaced: dict[str, list[str] | None] | None = None,
               added: dict[str, list[str]] | None = None, removed: dict[str, list[str]] | None = None, **entry) -> dict:
        """Change tables in one step, from what they were in ``base``.

        ``replaced`` gives whole tables new folders, or removes them with None; ``added`` and ``removed`` change single folders. If
        another load replaced or removed one of the same folders meanwhile, or changed a table replaced here,
        :class:`Conflict` is raised and nothing changes. Loads that only add rows never clash.
        """
        replaced, added, removed = replaced or {}, added or {}, removed or {}
        while True:
            now = self.state()
            tables = dict(now["tables"])
            clash = now["generation"] != base["generation"]
            for key, folders in replaced.items():
                clash |= tables.get(key) != base["tables"].get(key)
                tables[key] = folders
            for key in {**added, **removed}:
                gone = set(removed.get(key, []))
                clash |= not gone <= set(tables.get(key, []))
                tables[key] = [f for f in tables.get(key, []) if f not in gone] + added.get(key, [])
            if clash:
                self.log(run_id, entry.get("layer", ""), entry.get("table_name", ""), "refused", None, 0.0)
                raise Conflict("another load changed the same tables meanwhile")
            new = {"status": "ok", **entry, "run_id": run_id, "generation": now["generation"],
                   "tables": {key: folders for key, folders in tables.items() if folders is not None}}
            if self.record.append(new, now["number"] + 1):
                break
        changed = [*replaced, *added, *removed]
        try:
            self.show(changed)
        except Exception:
            # Names must not stand for a mixture: the record goes back, and the names with it.
            self.record.append({**new, "status": "undone", "tables": now["tables"]}, now["number"] + 2)
            self.show(changed)
            raise
        return self.state()

    def refresh(self, layer: str, table: str, df: DataFrame, run_id: str) -> int:
        """Replace ``layer.table`` with ``df`` in one step; return its rows.  On error
        the previous table stays in place."""
        started, base = time.monotonic(), self.state()
        rows, folders = self.write(layer, table, df, run_id, {"tables": {}})
        self.commit(base, run_id, replaced={f"{layer}.{table}": folders}, layer=layer, table_name=table, rows=rows,
                    seconds=time.monotonic() - started, folders=folders)
        return rows

    def store(self, layer: str, table: str, df: DataFrame, run_id: str) -> tuple[int, list[str]]:
        """Write and log one table of several that a later :meth:`commit` switches together."""
        started = time.monotonic()
        rows, folders = self.write(layer, table, df, run_id, {"tables": {}})
        self.log(run_id, layer, table, "ok", rows, time.monotonic() - started, folders=folders)
        return rows, folders

    def restore(self, number: int, run_id: str) -> None:
        """Give every table, and the record of accepted deliveries, the state after entry ``number``."""
        base, old = self.state(), self.state(number)
        if old["generation"] != base["generation"]:
            raise ValueError(f"entry {number} was written before the last reset")
        lost = [f for key, folders in old["tables"].items() if key.split(".")[0] in LAYERS
                for f in folders if not self._exists(f)]
        if lost:
            raise ValueError(f"{len(lost)} folders of entry {number} were deleted, such as {lost[0]}")
        self.commit(base, run_id, {key: old["tables"].get(key) for key in {**base["tables"], **old["tables"]}}, status="restored")

    # Storage.

    def _path(self, folder: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{folder}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _exists(self, folder: str) -> bool:
        files, path = self._path(folder)
        return files.exists(path)

    def _children(self, folder: str) -> list[str]:
        files, path = self._path(folder)
        return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []

    def _bytes(self, folder: str) -> int:
        files, path = self._path(folder)
        return files.getContentSummary(path).getLength()

    def copies(self, layer: str, table: str) -> list[str]:
        """Folders of all copies of a table that are in storage, current or not."""
        return [f"{layer}/{table}/{name}" for name in self._children(f"{layer}/{table}")]

    def unused(self, days: float = 7.0) -> dict[str, int]:
        """Folders that no table needed for ``days`` days, with their bytes.

        A state counts as needed for that long after another replaced it, so it can be restored and
        running queries can end. Copies that are younger may belong to a load still at
        work. The folders of all applications are found; deleting them is left to an operator."""
        since = _dt.datetime.now(_dt.timezone.utc) - _dt.timedelta(days=days)
        number, needed = self.record.last_number(), set()
        while number:
            entry = self.state(number)
            needed.update(f for folders in entry["tables"].values() for f in folders)
            if _dt.datetime.fromisoformat(entry["finished_at"]) < since:
                break
            number -= 1
        found = {}
        for layer in LAYERS:
            for version in (v for table in self._children(layer) for v in self.copies(layer, table)):
                parts = [f"{version}/{n}" for n in self._children(version) if n.startswith(f"{BUCKET}=")]
                rest = [p for p in parts if p not in needed] if any(p in needed for p in parts) else [version]
                files, path = self._path(version)
                old = files.getFileStatus(path).getModificationTime() <= since.timestamp() * 1000
                found.update({f: self._bytes(f) for f in rest if old and f not in needed})
        return found

    def remove_replaced(self) -> dict[str, int]:
        """Delete the copies, or buckets of copies, that this object wrote and no table consists of any more;
        return the bytes freed per table.  Folders that others wrote are never touched."""
        current = {f for folders in self.state()["tables"].values() for f in folders}
        freed: dict[str, int] = {}
        for version in list(self._written):
            parts = [f"{version}/{n}" for n in self._children(version) if n.startswith(f"{BUCKET}=")]
            in_use = version in current or any(p in current for p in parts)
            key = ".".join(version.split("/")[:2])
            for folder in [p for p in parts if p not in current] if in_use else filter(self._exists, [version]):
                freed[key] = freed.get(key, 0) + self._bytes(folder)
                files, path = self._path(folder)
                files.delete(path, True)
            if not in_use:
                self._written.remove(version)
        return freed

    # Load log.

    def log(self, run_id: str, layer: str, table: str, status: str, rows: int | None, seconds: float,
            error: str | None = None, error_code: str | None = None, error_state: str | None = None,
            folders: list[str] | None = None) -> None:
        """Add an entry that changes no table."""
        while True:
            now = self.state()
            if self.record.append({"generation": now["generation"], "run_id": run_id, "layer": layer, "table_name": table,
                                   "status": status, "rows": rows, "seconds": float(max(seconds, 0.0)), "error": error,
                                   "error_code": error_code, "error_state": error_state, "folders": folders,
                                   "tables": now["tables"]}, now["number"] + 1):
                return

    def read_log(self) -> DataFrame:
        """The load log since the last reset."""
        return self.record.entries().where((F.col("generation") == self.state()["generation"])
                                           & (F.col("status") != "reset"))

    def finished(self, run_id: str) -> dict[tuple[str, str], list[str]]:
        """(layer, table) -> folders of every table that run ``run_id`` finished."""
        rows = (self.read_log().where((F.col("run_id") == run_id) & (F.col("status") == "ok") & F.col("folders").isNotNull())
                .select("layer", "table_name", "folders").collect())
        return {(r["layer"], r["table_name"]): r["folders"] for r in rows}


def read_parquet_or_empty(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """The Parquet data at ``location``; no rows only if the folder does not exist
    yet.  Any other read error is raised, so a broken store is never mistaken
    for an empty one."""
    try:
        return spark.read.schema(schema).parquet(location)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def new_warehouse(spark: SparkSession) -> Warehouse:
    """A warehouse in a new folder under the session's checkpoint folder."""
    from tessera.session import scratch_path
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def root_cause(exc: BaseException) -> tuple[str, str, str]:
    """(message, code, SQL state) of what made a job fail.

    Code and state are those of the innermost cause that has them; the message is
    that cause's with the messages of all causes below it."""
    thrown = exc.java_exception if isinstance(exc, Py4JJavaError) else getattr(exc, "_origin", None)
    if thrown is None:
        condition = exc.getCondition() if isinstance(exc, PySparkException) else None
        state = exc.getSqlState() if isinstance(exc, PySparkException) else None
        return str(exc) or type(exc).__name__, condition or type(exc).__name__, state or GENERAL_ERROR
    gateway = SparkSession.active()._sc._gateway
    messages, code, state = [], None, None
    while thrown is not None:
        condition = (thrown.getCondition()
                     if is_instance_of(gateway, thrown, "org.apache.spark.SparkThrowable") else None)
        if condition:
            messages, code, state = [], condition, thrown.getSqlState()
        message = thrown.getMessage() or thrown.toString()
        if message not in messages:
            messages.append(message)
        innermost, thrown = thrown, thrown.getCause()
    return "\n".join(messages), code or innermost.getClass().getName(), state or GENERAL_ERROR

