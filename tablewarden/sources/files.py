"""Folder operations on any Hadoop-compatible file system (local, HDFS, object stores).

Used for atomic commits of job output: data is written to a fresh folder and
then renamed into place, so readers never see a partial table.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs_path(spark, path)
    fs.mkdirs(jpath)


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder; returns False when the target already exists."""
    fs, src = _fs_path(spark, source)
    _, dst = _fs_path(spark, target)
    if fs.exists(dst):
        return False
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(src, dst))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def parent_dir(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[0]


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Every data file under ``path`` (or the file itself); Spark skips names that begin with ``_`` or ``.``."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    base = fs.getFileStatus(jpath).getPath().toString()
    found, files = [], fs.listFiles(jpath, True)
    while files.hasNext():
        name = files.next().getPath().toString()
        if not any(part[:1] in ("_", ".") for part in name[len(base) :].split("/")):
            found.append(name)
    return found


def file_marks(spark: SparkSession, paths: list[str]) -> list[str]:
    """Full name, size and modification time of every file under ``paths``, sorted."""
    marks = []
    for path in paths:
        fs, jpath = _fs_path(spark, path)
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            status = files.next()
            marks.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return sorted(marks)


def data_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Size of every data file under the folder ``path``, by its name within the folder."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return {}
    base = len(fs.getFileStatus(jpath).getPath().toString()) + 1
    found, files = {}, fs.listFiles(jpath, True)
    while files.hasNext():
        status = files.next()
        name = status.getPath().toString()[base:]
        if not any(part[:1] in ("_", ".") for part in name.split("/")):
            found[name] = status.getLen()
    return found


def read_text(spark: SparkSession, path: str) -> str:
    """The whole of a small UTF-8 file."""
    fs, jpath = _fs_path(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small new UTF-8 file; returns False, and changes nothing, if it exists."""
    fs, jpath = _fs_path(spark, path)
    if fs.exists(jpath):
        return False
    try:
        stream = fs.create(jpath, False)
    except Py4JJavaError:
        if fs.exists(jpath):  # another writer was faster
            return False
        raise
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    return True
