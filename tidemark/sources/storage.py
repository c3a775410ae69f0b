"""Stored tables: where outputs live, atomic overwrites and versioned tables.

Outputs go under the folder that the cluster names in ``spark.checkpoint.dir``
(a shared file system on a real cluster), so a lost executor or a restarted
job finds them again. Paths are handled through the Hadoop ``FileSystem`` of
the session, which works for local, HDFS and object-store paths alike.

A *versioned table* is a folder of ``v=<n>`` sub-folders. A version counts only
once Spark's committer has written its ``_SUCCESS`` marker, so a job that dies
mid-write leaves no half-visible table, and rewriting version ``n`` (after a
restart) replaces it with the same content. Readers take the highest complete
version. This gives idempotent, restartable merges without extra libraries.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for stored outputs")
    return root.rstrip("/")


# Layout version of stored outputs; a change in what a stored table holds
# bumps it, so outputs written by an older layout are never read back.
STORE_LAYOUT = "v3"


def input_fingerprint(spark: SparkSession, data_dir: str, inputs: Sequence[str] | None = None) -> str:
    """A digest of the files (paths, sizes, modification times) of the tables ``inputs``, or of all files under ``data_dir``."""
    entries = []
    for path in [data_dir] if inputs is None else [f"{data_dir.rstrip('/')}/{name}.parquet" for name in inputs]:
        entries += [f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}" for st in _files(*_jvm_path(spark, path))]
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()


def work_dir(spark: SparkSession, data_dir: str, *parts: str, inputs: Sequence[str] | None = None) -> str:
    """A folder for outputs derived from the tables ``inputs`` of ``data_dir`` (by default from any of its files).

    Kept apart per input folder and per state of those tables: when one of them
    changes, later jobs get a new folder instead of outputs built from the old
    input. Other tables may change without any effect.
    """
    norm = os.path.normpath(data_dir)
    digest = hashlib.sha1((norm + "|" + input_fingerprint(spark, data_dir, inputs)).encode()).hexdigest()[:12]
    tag = os.path.basename(norm) + "-" + digest
    return "/".join([checkpoint_root(spark), "tidemark", STORE_LAYOUT, tag, *parts])


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def _files(fs, hpath, recursive: bool = True) -> Iterator:
    """Hadoop's status of every file under a path, none if it does not exist.

    ``listFiles`` would look up owner and permissions too, on a local disk with a new process for each file.
    """
    for st in fs.listStatus(hpath) if fs.exists(hpath) else []:
        if st.isFile():
            yield st
        elif recursive:
            yield from _files(fs, st.getPath())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _jvm_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> list[str]:
    """Full paths of the files under ``path``."""
    return [st.getPath().toString() for st in _files(*_jvm_path(spark, path), recursive)]


def rename_files(spark: SparkSession, root: str, targets: dict[str, str]) -> None:
    """Rename files within the file system of ``root``, from key to value, creating each new parent folder once."""
    fs, _ = _jvm_path(spark, root)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for folder in {dst.rsplit("/", 1)[0] for dst in targets.values()}:
        fs.mkdirs(hadoop_path(folder))
    for src, dst in targets.items():
        if not fs.rename(hadoop_path(src), hadoop_path(dst)):
            raise OSError(f"could not rename {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this library created in the same run (e.g. a staging folder)."""
    fs, hpath = _jvm_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing earlier output."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# ---------------------------------------------------------------- versions


def _version_name(version: int) -> str:
    return f"v={version:010d}"


def complete_versions(spark: SparkSession, base: str) -> list[int]:
    """Committed version numbers of a versioned table, ascending."""
    out = []
    for name in list_dirs(spark, base):
        if name.startswith("v=") and is_complete(spark, f"{base}/{name}"):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, base: str) -> int | None:
    versions = complete_versions(spark, base)
    return versions[-1] if versions else None


def version_path(base: str, version: int) -> str:
    return f"{base}/{_version_name(version)}"


def commit_version(df: DataFrame, base: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the table at ``base`` (replacing a partial one)."""
    path = version_path(base, version)
    write_parquet(df, path)
    return path


def read_latest(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """The highest committed version, or an empty table of ``schema``."""
    version = latest_version(spark, base)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(base, version))


def read_version_before(spark: SparkSession, base: str, version: int, schema: StructType) -> DataFrame:
    """The highest committed version below ``version`` (the input of a replayed step)."""
    earlier = [v for v in complete_versions(spark, base) if v < version]
    if not earlier:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(base, earlier[-1]))

