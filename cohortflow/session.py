"""Session helpers: a tuned local session and the shared folder for durable intermediates."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "cohortflow") -> SparkSession:
    """A session with adaptive execution (including skew-join splitting) on and the web UI off.

    On a cluster, ``spark-submit`` supplies the master and sizing and both arguments stay
    unset; for a local run pass a master such as ``local[8]``, and the shuffle partition
    count defaults to 8.
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
        shuffle_partitions = shuffle_partitions or 8
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


_LOCAL_SHARED: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Models, stream checkpoints and lineage-cutting checkpoints live here, because every
    executor can reach it. The setting is read from the session and registered as the
    checkpoint folder. Only when it is missing and Spark runs in local mode (a test setup) is
    a fresh folder created, once per application; on a cluster a missing setting is an error,
    since a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = _LOCAL_SHARED.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="cohortflow-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def code_fingerprint(*modules) -> str:
    """A short digest of the source of ``modules``.

    Stored models and stream checkpoints are only valid for the code that produced them, so
    their folders are keyed by this digest: after a change to the job definition, a run starts
    fresh instead of resuming state written by different code.
    """
    import inspect

    digest = hashlib.sha1()
    for module in modules:
        digest.update(inspect.getsource(module).encode("utf-8"))
    return digest.hexdigest()[:12]


def workspace(spark: SparkSession, kind: str, *key_parts: str) -> str:
    """A stable sub-folder of the shared folder for one job and one input.

    The name is derived from the inputs so that a rerun finds its own checkpoint, model or
    archive again, which is what makes stream restarts and model reuse work.
    """
    digest = hashlib.sha1("\x1f".join(key_parts).encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/cohortflow/{kind}/{digest}"


def data_version(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of the files of a table, which changes with its content."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath().toString()}:{file.getLen()}:{file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()[:16]


def is_folder(spark: SparkSession, path: str) -> bool:
    """True for a folder and false for a file; a missing path is an error."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run, on any file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, checked through Hadoop so that any file system works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
