"""The declared schema of a stored table, kept in small files beside its data.

Readers need no data file to learn the columns, so a table without rows reads as an empty one, and no read has
to merge the footers of all files. A table only gains columns, so each schema is a new file named by its number of columns, and the
largest counts. A file gets its name once it is complete: a crash never leaves half a schema.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql import types as T

FILE = "_table_schema-{:05d}.json"


def _path(spark: SparkSession, root: str, name: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def declared(spark: SparkSession, root: str) -> T.StructType | None:
    """The schema declared for the table at ``root``; None for a folder that another tool wrote."""
    fs, pattern = _path(spark, root, "_table_schema-*.json")
    files = fs.globStatus(pattern)
    if not files:
        return None
    stream = fs.open(max((file.getPath() for file in files), key=lambda path: path.getName()))
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return T.StructType.fromJson(json.loads(text))


def declare(spark: SparkSession, root: str, schema: T.StructType, text_columns: Collection[str] = ()) -> None:
    """Add the columns of ``schema`` that the table doesn't have yet; ``text_columns`` are declared as text."""
    before = declared(spark, root)
    known = {f.name for f in before.fields} if before else set()
    added = [T.StructField(f.name, T.StringType() if f.name in text_columns else f.dataType, True) for f in schema.fields if f.name not in known]
    if before and not added:
        return
    whole = T.StructType([*(before.fields if before else ()), *added])
    fs, fresh = _path(spark, root, f"_{uuid.uuid4().hex}")
    stream = fs.create(fresh, True)
    try:
        stream.write(bytearray(whole.json().encode("utf-8")))
    finally:
        stream.close()
    fs.rename(fresh, _path(spark, root, FILE.format(len(whole.fields)))[1])
