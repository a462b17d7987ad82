"""Row-level operators: projections, filters, price maps, merges, splits and flat maps."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Price factors of the two order tiers: regular orders pay 80 percent, VIP orders pay 80 percent
# and then 70 percent of that.
REGULAR_FACTORS = (0.8,)
VIP_FACTORS = (0.8, 0.7)


def project(df: DataFrame, **renames: str | Column) -> DataFrame:
    """Selects and renames: ``project(df, product="product_name")`` keeps one renamed column."""
    return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(name)
                       for name, src in renames.items()])


def filter_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Keeps the rows where ``cond`` is true; null counts as false."""
    return df.where(cond)


def require_present(df: DataFrame, *cols: str) -> DataFrame:
    """Drops records that miss any of ``cols`` (null); empty strings and zeros stay."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def apply_discount(df: DataFrame, price: str, factors: Sequence[float], out: str = "actual_price") -> DataFrame:
    """Adds ``out``: ``price`` as a double multiplied by each factor in turn, unrounded.

    The association matters: ``(100 * 0.8) * 0.7`` is 56.0, ``100 * (0.8 * 0.7)`` is not.
    """
    expr = F.col(price).cast("double")
    for factor in factors:
        expr = expr * F.lit(float(factor))
    return df.withColumn(out, expr)


def co_map(left: DataFrame, right: DataFrame, f_left: Callable[[DataFrame], DataFrame],
           f_right: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Maps two inputs by different rules into one output; nothing is matched or deduplicated."""
    return f_left(left).unionByName(f_right(right))


def merge_streams(*dfs: DataFrame) -> DataFrame:
    """Union of several inputs with the same columns, keeping every row and duplicate."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def branch_column(branches: Mapping[str, Column], default: str | None = None) -> Column:
    """The name of the first branch whose condition holds (in mapping order), else ``default``."""
    expr = None
    for name, cond in branches.items():
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def split_by(df: DataFrame, branches: Mapping[str, Column], name: str = "branch") -> dict[str, DataFrame]:
    """Splits one input into several, each row going to the first branch that accepts it."""
    tagged = df.withColumn(name, branch_column(branches))
    return {b: tagged.where(F.col(name) == b).drop(name) for b in branches}


def flat_map(df: DataFrame, fn: Callable[..., Column], *args: str) -> DataFrame:
    """One record to any number: ``fn`` builds an array of structs from columns, one row per element.

    Stays a JVM expression (``explode``), so it also runs on streams without Python.
    """
    elements = fn(*[F.col(a) for a in args])
    return df.select("*", F.explode(elements).alias("_element")).select("_element.*")


def flat_map_python(df: DataFrame, fn: Callable[[dict], Iterator[dict]], schema: StructType | str) -> DataFrame:
    """One record to any number with arbitrary Python, run over Arrow batches of each partition."""
    names = _field_names(schema, df)

    def run(batches):
        for pdf in batches:
            rows = [out for rec in pdf.to_dict("records") for out in fn(rec)]
            yield pd.DataFrame.from_records(rows, columns=names)

    return df.mapInPandas(run, schema)


def _field_names(schema: StructType | str, df: DataFrame) -> list[str]:
    if isinstance(schema, StructType):
        return schema.fieldNames()
    return df.sparkSession.createDataFrame([], schema).columns


def map_with_resource(df: DataFrame, open_resource: Callable[[int], object],
                      fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                      close_resource: Callable[[object], None], schema: StructType | str) -> DataFrame:
    """Maps Arrow batches with a resource opened once per task and closed when the task ends.

    ``open_resource`` receives the partition id; ``close_resource`` runs even when ``fn`` raises.
    """
    def run(batches):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        resource = open_resource(ctx.partitionId() if ctx is not None else -1)
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            close_resource(resource)

    return df.mapInPandas(run, schema)


def without_copies(df: DataFrame, key: str, rows_per_task: int = 500_000) -> DataFrame:
    """One row per value of ``key``; a large stored table is dealt over so many tasks that none holds much more
    than ``rows_per_task`` rows."""
    tasks = df.count() // rows_per_task
    if tasks > df.sparkSession.sparkContext.defaultParallelism:
        df = df.repartition(tasks, key)
    return df.dropDuplicates([key])
