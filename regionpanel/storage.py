"""Stored tables whose versions share unchanged partitions, and the folder they live in.

A stored table is a folder with the rows of each partition in a folder per write,
``<column>=<value>/<write>`` (``all/<write>`` without partitions). A version is a manifest, a small file that
names the folders that make up the table. So a version that changes one partition writes only that one
and names the folders of the others again.

Readers use the version named by the pointer file ``_CURRENT-<n>-<version>`` with the highest number.
Writing a version never touches the files readers see, and the switch is the creation of one empty file
whose name says it all, so a reader gets either the old or the new rows, never a mix. A writer that
stops half way leaves folders that no version names and the old pointer in place, so rerunning the job
gives the same table as one uninterrupted run.

Folders that a newer version replaced are removed once no reader can still be at them. A run removes only
what it wrote itself; ``unused_folders`` lists what earlier runs left.

All paths go through the Hadoop FileSystem API of the session, so the same code works on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_POINTER = "_CURRENT"
_MANIFESTS = "_manifests"
_WHOLE = "all"

# Layout version of job folders; stream checkpoints and stored state of an older layout are
# never resumed from.
STATE_LAYOUT = "v4"

# Readers may use replaced files for so long.
READER_SECONDS = 6 * 3600.0

# What this run wrote, by table: path and when a current version last named it.
_written: dict[str, dict[str, float]] = {}


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach. Only a local-mode
    session without the setting gets a fresh folder of its own, and the session is told about it
    so that ``DataFrame.checkpoint`` uses it too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for stored tables")
        root = tempfile.mkdtemp(prefix="regionpanel-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root.rstrip("/")


def frozen(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder, so fits do not recompute its lineage."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def job_folder(spark: SparkSession, job: str, source_dir: str) -> str:
    """A folder for one job's stored tables and stream checkpoints over one set of sources."""
    fs, path, _ = _fs(spark, source_dir)
    key = hashlib.sha1(fs.makeQualified(path).toString().encode("utf-8")).hexdigest()[:12]
    return f"{storage_root(spark)}/regionpanel/{STATE_LAYOUT}/{job}/{key}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, without hidden ones."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    return sorted(name for name in found if name[0] not in "_.")


def _pointers(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Numbers and versions of all pointers of ``table``, the one readers use last."""
    fs, _, jvm = _fs(spark, table)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{table}/{_POINTER}-*-*"))
    names = [status.getPath().getName()[len(_POINTER) + 1:].split("-", 1) for status in found or []]
    return sorted((int(number), version) for number, version in names)


def current_version(spark: SparkSession, table: str) -> str | None:
    """The version that readers of ``table`` should use, or None before the first write."""
    pointers = _pointers(spark, table)
    return pointers[-1][1] if pointers else None


def current_label(spark: SparkSession, table: str) -> str | None:
    """The label that the current version of ``table`` was written with, or None."""
    parts = (current_version(spark, table) or "").split("-")
    return parts[1] if len(parts) == 3 else None


def _manifest(spark: SparkSession, table: str, version: str) -> dict:
    fs, path, jvm = _fs(spark, f"{table}/{_MANIFESTS}/{version}")
    stream = fs.open(path)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _partition(column: str, value: object) -> str:
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"


def write_version(df: DataFrame, table: str, partition_by: str | None = None, label: str | None = None,
                  touched: list | None = None) -> str:
    """Writes ``df`` for a new, not yet visible version of ``table`` and returns the version's name.

    ``label``, letters and digits, says what the version was made from. With ``touched``, values of
    ``partition_by``, the version replaces only these partitions and shares all others with the current
    one; ``df`` then holds the whole content of the touched partitions and nothing else. Rows of one
    partition are gathered before the write, so that a partition has few files.
    """
    spark = df.sparkSession
    base = current_version(spark, table) if touched is not None else None
    folders = _manifest(spark, table, base)["folders"] if base else {}
    for value in touched or []:
        folders.pop(_partition(partition_by, value), None)
    write = uuid.uuid4().hex
    staged = f"{table}/_staged-{write}"
    writer = (df.hint("rebalance", F.col(partition_by)) if partition_by else df).write.mode("errorifexists")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(staged)
    fs, staged_path, jvm = _fs(spark, staged)
    path = jvm.org.apache.hadoop.fs.Path
    made = _written.setdefault(table, {})
    for name in _children(spark, staged) if partition_by else [_WHOLE]:
        if name in folders:
            raise ValueError(f"{name} of {table} isn't among the touched partitions")
        fs.mkdirs(path(f"{table}/{name}"))
        if not fs.rename(path(f"{staged}/{name}") if partition_by else staged_path, path(f"{table}/{name}/{write}")):
            raise RuntimeError(f"could not move the rows of {name} into {table}")
        folders[name] = write
        made[f"{name}/{write}"] = time.time()
    if partition_by:
        fs.delete(staged_path, True)
    version = "-".join(["v", *([label] if label else []), write])
    out = fs.create(path(f"{table}/{_MANIFESTS}/{version}"), False)
    out.write(bytearray(json.dumps({"schema": df.schema.jsonValue(), "folders": folders, "base": base}).encode()))
    out.close()
    return version


def commit_version(spark: SparkSession, table: str, version: str, attempts: int = 20) -> None:
    """Makes ``version`` the one that readers of ``table`` see.

    Creating the pointer's file is the whole switch; its name holds the version, so a stop at any
    moment leaves either the old or the new version current. Of two writers that take the same number
    at once, readers see one, and the other takes the next number. A version that shares partitions with
    an earlier one fails if that one is no longer current, as it would undo what was written since.
    """
    fs, _, jvm = _fs(spark, table)
    manifest = _manifest(spark, table, version)
    for _ in range(attempts):
        pointers = _pointers(spark, table)
        if manifest["base"] and pointers[-1][1] != manifest["base"]:
            break
        following = pointers[-1][0] + 1 if pointers else 1
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{table}/{_POINTER}-{following:012d}-{version}"), False).close()
        number, current = _pointers(spark, table)[-1]
        if current == version or number > following:
            made = _written.setdefault(table, {})
            replaced = _manifest(spark, table, pointers[-1][1])["folders"] if pointers else {}
            for name, write in [*replaced.items(), *manifest["folders"].items()]:
                if f"{name}/{write}" in made:
                    made[f"{name}/{write}"] = time.time()
            return
    raise RuntimeError(f"could not switch {table} to {version}")


def unused_folders(spark: SparkSession, table: str) -> list[str]:
    """Folders of ``table`` that the current version doesn't name, for a clean-up while no job runs."""
    version = current_version(spark, table)
    used = {f"{name}/{write}" for name, write in _manifest(spark, table, version)["folders"].items()} if version else set()
    found = [f"{name}/{write}" for name in _children(spark, table) for write in _children(spark, f"{table}/{name}")]
    return [f"{table}/{folder}" for folder in found if folder not in used]


def remove_replaced(spark: SparkSession, table: str, reader_seconds: float = READER_SECONDS) -> int:
    """Removes folders that this run wrote and replaced more than ``reader_seconds`` ago; returns their number.

    The current version stays, and so does what a version named until lately, as a reader may still be at it.
    """
    made = _written.get(table, {})
    old = [folder for folder, used in made.items() if used <= time.time() - reader_seconds]
    if not old:
        return 0
    current = _manifest(spark, table, current_version(spark, table))["folders"]
    fs, _, jvm = _fs(spark, table)
    removed = 0
    for folder in old:
        name, write = folder.rsplit("/", 1)
        if current.get(name) != write:
            fs.delete(jvm.org.apache.hadoop.fs.Path(f"{table}/{folder}"), True)
            del made[folder]
            removed += 1
    return removed


def partition_values(df: DataFrame, column: str) -> list:
    """The values of a partition column in ``df``, null included. Meant for columns with few values, such as years."""
    return [row[0] for row in df.select(column).distinct().collect()]


def of_partitions(df: DataFrame, column: str, values: list) -> DataFrame:
    """The rows of ``df`` in some partitions; only their folders are read."""
    named = F.col(column).isin([v for v in values if v is not None])
    return df.where(named | F.col(column).isNull() if None in values else named)


def replace_table(df: DataFrame, table: str, partition_by: str | None = None, label: str | None = None,
                  touched: list | None = None) -> str:
    """Writes ``df`` as the new content of ``table``, or of its ``touched`` partitions, and switches readers to it."""
    version = write_version(df, table, partition_by, label, touched)
    commit_version(df.sparkSession, table, version)
    remove_replaced(df.sparkSession, table)
    return version


def read_version(spark: SparkSession, table: str, version: str) -> DataFrame:
    """The rows of one version of ``table``; filters on its partition column leave out whole folders."""
    manifest = _manifest(spark, table, version)
    schema = StructType.fromJson(manifest["schema"])
    paths = [f"{table}/{name}/{write}" for name, write in manifest["folders"].items()]
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    rows = (reader if _WHOLE in manifest["folders"] else reader.option("basePath", table)).parquet(*paths)
    return rows.select(*[F.col(f"`{name}`") for name in schema.fieldNames()])


def read_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of the current version of ``table``, or None before the first write."""
    version = current_version(spark, table)
    return None if version is None else read_version(spark, table, version)
