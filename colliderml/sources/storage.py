"""Shared-storage helpers: job folders, existence checks, atomic publish.

Job outputs live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder, so a
lost executor or a restarted driver finds them again. File-system calls go
through Hadoop's FileSystem API, so HDFS, object stores and local disks work
alike.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; raises when none is configured.

    The configured ``spark.checkpoint.dir`` is preferred over the context's
    checkpoint folder, which Spark suffixes with a per-application id: stage
    outputs must be found again by a restarted application.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job outputs "
            "(SparkContext.setCheckpointDir or the spark.checkpoint.dir setting)"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one job's outputs under the shared checkpoint folder.

    With ``fresh`` a unique suffix is added, so concurrent or repeated runs
    never overwrite each other; without it the path is stable, which lets a
    restarted job find the outputs of its finished stages.
    """
    base = f"{checkpoint_root(spark)}/colliderml/{name}"
    return f"{base}-{uuid.uuid4().hex[:12]}" if fresh else base


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a finished folder into place; the destination must not exist yet."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise RuntimeError(f"could not publish {src} as {dst}")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file (a completion marker); overwrites an earlier one."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Plain files directly inside a folder (no recursion), sorted by name."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isFile() and name.endswith(suffix) and not name.startswith((".", "_")):
            out.append(status.getPath().toString())
    return sorted(out)


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders and globs as they are, a single file as a one-file glob.

    The stream source watches folders; for a table stored as one file, the
    glob ``<parent>/<name with its last character in brackets>`` matches just
    that file while letting the source treat the parent as its folder.
    """
    fs, p = _fs(spark, path)
    if not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return path
    trimmed = path.rstrip("/")
    return f"{trimmed[:-1]}[{trimmed[-1]}]"
