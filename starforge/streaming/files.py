"""Small file-system helpers for landing and archive folders.

They touch only metadata (listing, renaming) and run on the driver over
lists bounded by the number of landed objects, never over file contents.
"""

from __future__ import annotations

import fnmatch

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def file_states(spark: SparkSession, root: str, pattern: str = "*.csv") -> dict[str, tuple[int, int]]:
    """Modification time (in milliseconds) and length of the files below
    ``root`` whose base name matches ``pattern``, by their name relative to
    ``root``; hidden names (leading '.' or '_') are skipped."""
    fs, base = _fs(spark, root)
    if not fs.exists(base):
        return {}
    prefix = fs.makeQualified(base).toUri().getPath().rstrip("/") + "/"
    out = {}
    it = fs.listFiles(base, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith((".", "_")) and fnmatch.fnmatchcase(name, pattern):
            out[st.getPath().toUri().getPath().removeprefix(prefix)] = (st.getModificationTime(), st.getLen())
    return out


def list_files(spark: SparkSession, root: str, pattern: str = "*.csv") -> list[str]:
    """Names of the same files."""
    return sorted(file_states(spark, root, pattern))


def list_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly below ``root``."""
    fs, base = _fs(spark, root)
    return sorted(st.getPath().getName() for st in fs.listStatus(base) if st.isDirectory()) if fs.exists(base) else []


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def move_into(spark: SparkSession, root: str, names: list[str], target_root: str, label: str) -> list[str]:
    """Move ``root/name`` to ``target_root/name`` for each name; returns them.

    Where an earlier file of that name is kept already, ``label`` is put before
    the new one's ending, so that none replaces another.
    """
    jvm = spark.sparkContext._jvm
    fs, _ = _fs(spark, root)
    for name in names:
        src = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}")
        dst = jvm.org.apache.hadoop.fs.Path(f"{target_root.rstrip('/')}/{name}")
        if fs.exists(dst):
            stem, dot, ending = name.rpartition(".")
            dst = jvm.org.apache.hadoop.fs.Path(f"{target_root.rstrip('/')}/{stem}.{label}{dot}{ending}")
        fs.mkdirs(dst.getParent())
        if fs.exists(dst) or not fs.rename(src, dst):
            raise OSError(f"could not move {name} to {dst.toString()}")
    return names
