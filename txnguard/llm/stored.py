"""Intermediate tables in the shared working folder: they cut lineage and outlive lost executors."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from txnguard.session import delete_path, fresh_path

#: Folder of each table that this process wrote and still refers to.
FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table as Parquet under a new path of the shared folder and read it back."""
    path = fresh_path(table.sparkSession, name)
    table.write.parquet(path)
    written = table.sparkSession.read.schema(table.schema).parquet(path)
    FOLDERS[written] = path
    return written


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned, once nothing reads it any more; others stay."""
    path = FOLDERS.pop(table, None)
    if path:
        delete_path(table.sparkSession, path)
