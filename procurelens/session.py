"""Session and shared-storage helpers.

Jobs that cut lineage (``DataFrame.checkpoint``) or write side tables need a
folder every executor can reach.  On a cluster that is ``spark.checkpoint.dir``;
we read it from the session and only fall back to a fresh local folder when the
session has none (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "procurelens",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured the way the library expects: UTC, ANSI, AQE on, UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Feed timestamps are UTC instants and all date cuts are defined in UTC; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the session (``spark.checkpoint.dir``).  Only a local-mode session
    without one gets a fresh local folder; a cluster session must name shared
    storage, since executors on other machines write there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        configured = tempfile.mkdtemp(prefix="procurelens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def workspace_root(spark: SparkSession) -> str:
    """The shared folder under which jobs write, the same for all sessions with one checkpoint folder."""
    own = spark.conf.get("procurelens.workspace", None)
    # Spark gives each session a new folder inside the checkpoint folder that was set.
    return own or os.path.join(os.path.dirname(_strip_scheme(checkpoint_dir(spark)).rstrip("/")), "procurelens")


def workspace(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared workspace."""
    return os.path.join(workspace_root(spark), job, uuid.uuid4().hex[:12])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark reads."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def stored_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size, modification time) of every file under ``path``, in any store that Spark reads; none if it is absent."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = at.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(at):
        return []
    files, found = store.listFiles(at, True), []
    while files.hasNext():
        entry = files.next()
        found.append((entry.getPath().toString(), entry.getLen(), entry.getModificationTime()))
    return sorted(found)


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` with its whole content at once; false if it exists already."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    at = hadoop.Path(path)
    draft = hadoop.Path(at.getParent(), f".{at.getName()}-{uuid.uuid4().hex}")
    store = at.getFileSystem(spark._jsc.hadoopConfiguration())
    out = store.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if store.getUri().getScheme() != "file":
        # A rename never replaces a file there.
        return not store.exists(at) and store.rename(draft, at)
    # A local rename would replace the other writer's file; a link never does.
    try:
        os.link(draft.toUri().getPath(), at.toUri().getPath())
        return True
    except FileExistsError:
        return False


def read_file(spark: SparkSession, path: str) -> str:
    """The text of the small file ``path``."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    source = at.getFileSystem(spark._jsc.hadoopConfiguration()).open(at)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders directly in ``path``, without hidden ones."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = at.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(at)
    names = [entry.getPath().getName() for entry in found if entry.isDirectory()]
    return sorted(name for name in names if name[0] not in "._")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete ``path``, a folder that the caller has written itself."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark._jsc.hadoopConfiguration()).delete(at, True)


def _strip_scheme(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def ship_with_tasks(module_name: str) -> None:
    """Serialise the functions of ``module_name`` by value into Python tasks.

    Executors then need only pyspark, pandas and numpy installed, not this
    library; the per-batch functions travel with the task.
    """
    import sys

    from pyspark import cloudpickle

    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
