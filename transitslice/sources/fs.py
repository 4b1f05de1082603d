"""Small file-system helpers over Hadoop's FileSystem, so paths on HDFS, object
stores and local disks are treated alike."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def is_folder(spark: SparkSession, path: str) -> bool:
    return exists(spark, path) and bool(_fs(spark, path).getFileStatus(_path(spark, path)).isDirectory())


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme, authority, no trailing slash)."""
    p = _path(spark, path)
    return str(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()).rstrip("/")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Base names of the entries directly inside ``folder`` (not recursive)."""
    fs = _fs(spark, folder)
    p = _path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def join(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file at ``path``, a file or a folder of files; 0 if there is none."""
    fs, p = _fs(spark, path), _path(spark, path)
    return max((s.getLen() for s in fs.listStatus(p) if s.isFile()), default=0) if fs.exists(p) else 0


def make_folder(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def remove_made(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the running job itself made for its own files."""
    _fs(spark, folder).delete(_path(spark, folder), True)


def replace(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target`` in one step, in place of the file that is there."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    old, new = _path(spark, qualified(spark, source)), _path(spark, qualified(spark, target))
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(new.toUri(), conf).rename(old, new, options)
