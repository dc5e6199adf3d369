"""Session settings and shared-storage helpers.

All event times are UTC. Jobs that write intermediate data put it under the
shared folder the cluster names in ``spark.checkpoint.dir``; nothing is written
to a machine-local temporary folder unless the session runs in local mode and
names no folder itself.
"""

from __future__ import annotations

import contextlib
import datetime
import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("stationflow")


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; timestamps are instants in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key; the last value counts, as in most JSON readers."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged data.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a fresh folder; a cluster session
    without one is an error, because executors need a folder they all see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="stationflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, unique to this run."""
    return f"{shared_root(spark)}/stationflow/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty if it is absent)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a path this run created itself (staging data, a lock file)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (metadata, a marker) through Hadoop's file system."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


@contextlib.contextmanager
def single_writer(spark: SparkSession, table_path: str):
    """Hold an exclusive lock file in a table folder while writing it.

    Creating the file fails when another writer holds it, so two jobs never
    rewrite the same table at once. Spark readers skip files starting with '_'.
    """
    lock = f"{table_path.rstrip('/')}/_writer.lock"
    fs, p = _fs_path(spark, lock)
    try:
        out = fs.create(p, False)
    except Exception as exc:
        held = ""
        if fs.exists(p):
            since = datetime.datetime.fromtimestamp(fs.getFileStatus(p).getModificationTime() / 1000, datetime.timezone.utc)
            held = f" since {since.isoformat()}; if no writer is running, an operator may remove {lock}"
        raise RuntimeError(f"another writer holds {table_path}{held}") from exc
    out.close()
    try:
        yield
    finally:
        fs.delete(p, False)
