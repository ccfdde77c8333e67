"""Small file-system helpers that work on any Hadoop-compatible store.

Shared folders on a cluster are usually not local paths, so existence checks,
listings and small JSON documents go through the session's Hadoop file system.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def any_match(spark: SparkSession, pattern: str) -> bool:
    """True when some path matches the glob pattern."""
    fs, p = _fs_and_path(spark, pattern)
    return bool(fs.globStatus(p))


def listing(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(name, size, modification time) of every file under a path, recursively."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def write_json(spark: SparkSession, path: str, doc: dict) -> None:
    """Write one small JSON document (overwriting)."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(json.dumps(doc, sort_keys=True).encode("utf-8")))
    finally:
        out.close()


def read_json(spark: SparkSession, path: str) -> dict:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
    finally:
        stream.close()
    return json.loads("\n".join(lines))
