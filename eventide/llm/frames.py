"""Helpers shared by the corpus operators: stored intermediate tables and Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from eventide.session import ship_package


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written as a Parquet table below ``folder`` (shared storage) and read back.

    This cuts the lineage, so a lost executor costs no recomputation. A join of two stored tables
    also shuffles both sides afresh, which lets Spark split the partitions of a hot key.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_arrow(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` with this package shipped to the Python workers first."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def only_ids(docs: DataFrame, ids: DataFrame, id_col: str, keep: bool = True) -> DataFrame:
    """The rows of ``docs`` whose id is in the one-column table ``ids`` (or is not, with ``keep=False``)."""
    wanted = ids.toDF("wanted_id")
    how = "left_semi" if keep else "left_anti"
    return docs.join(wanted, docs[id_col] == wanted["wanted_id"], how)
