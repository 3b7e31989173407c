"""Small storage helpers on the Hadoop file system of the session.

They let jobs check whether a table folder was completely written (Spark's
commit protocol writes ``_SUCCESS`` last) and record small run manifests.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when a folder holds a committed Spark write."""
    return exists(spark, folder.rstrip("/") + "/_SUCCESS")


def complete_subfolders(
    spark: SparkSession, folder: str, prefix: str, wanted: Callable[[str], bool] = lambda name: True
) -> list[str]:
    """Subfolders of ``folder`` named ``prefix...`` that are ``wanted`` and hold a committed write.

    One listing of the folder plus one check per subfolder; used for
    micro-batch output, which has one subfolder per batch.
    """
    if not exists(spark, folder):
        return []
    fs, p = _fs(spark, folder)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and wanted(name):
            path = status.getPath().toString()
            if is_complete(spark, path):
                out.append(path)
    return sorted(out)


def hidden_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Files of a folder that Spark's readers pass over, since their names begin
    with ``_`` or ``.``, and that end in ``suffix``."""
    if not exists(spark, folder):
        return []
    fs, p = _fs(spark, folder)
    paths = [s.getPath() for s in fs.listStatus(p) if s.isFile()]
    return sorted(x.toString() for x in paths if x.getName()[:1] in ("_", ".") and x.getName().endswith(suffix))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing it (used for run manifests)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    if not exists(spark, path):
        return None
    return "\n".join(r.value for r in spark.read.text(path).collect())


def write_json(spark: SparkSession, path: str, value) -> None:
    write_text(spark, path, json.dumps(value, sort_keys=True))


def read_json(spark: SparkSession, path: str):
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


def publish_json(spark: SparkSession, path: str, value) -> None:
    """Write a small JSON file that appears at ``path`` whole or not at all."""
    draft = f"{path}.draft"
    write_json(spark, draft, value)
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    if fs.exists(p) or not fs.rename(jvm.org.apache.hadoop.fs.Path(draft), p):
        raise FileExistsError(f"{path} was written by another run")


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files directly in a folder, in order; none if it is missing."""
    if not exists(spark, folder):
        return []
    fs, p = _fs(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def data_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Bytes of every data file below a folder."""
    fs, p = _fs(spark, folder)
    found, sizes = fs.listFiles(p, True), []
    while found.hasNext():
        status = found.next()
        if status.getPath().getName()[:1] not in ("_", "."):
            sizes.append(status.getLen())
    return sizes
