"""What a folder holds, listed through Hadoop's file system API, so any store that Spark reads will do."""

from __future__ import annotations

import posixpath
import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    """A file or folder directly in a folder."""

    name: str
    uri: str
    is_folder: bool
    size: int


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def list_folder(spark: SparkSession, folder: str) -> list[Entry]:
    """The entries directly in ``folder`` by name, hidden ones included; none if it doesn't exist."""
    fs, target = _file_system(spark, folder)
    if not fs.exists(target):
        return []
    found = fs.listStatus(target)
    entries = [Entry(s.getPath().getName(), s.getPath().toString(), s.isDirectory(), s.getLen()) for s in found]
    return sorted(entries, key=lambda e: e.name)


def data_files(spark: SparkSession, folder: str) -> list[Entry]:
    """The files of a dataset that Spark wrote to ``folder``, also in its partition folders; markers are left out."""
    found = []
    for entry in list_folder(spark, folder):
        if not entry.name.startswith(("_", ".")):
            found += data_files(spark, entry.uri) if entry.is_folder else [entry]
    return found


def deliveries(spark: SparkSession, raw_dir: str, pattern: str) -> dict[str, str]:
    """The uri of each monthly delivery in ``raw_dir``, by month; ``pattern`` is its name with ``{month}`` for ``yyyy-MM``."""
    name = re.compile(re.escape(pattern).replace(re.escape("{month}"), r"(\d{4}-\d{2})"))
    return {m[1]: e.uri for e in list_folder(spark, raw_dir) if (m := name.fullmatch(e.name))}


def remove_folder(spark: SparkSession, parent: str, name: str) -> None:
    """Delete a scratch folder; for callers that made it in the same run."""
    fs, target = _file_system(spark, posixpath.join(parent, name))
    fs.delete(target, True)
