"""Text, JSON and JDBC readers, and file sinks.

Writers never force a single output file unless asked: on a large cluster a one-file
write funnels the whole result through one task. They refuse to write over an existing folder
unless the caller passes another ``mode``, so earlier results are never removed by accident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    header: bool = True,
    sep: str = ",",
    null_value: str = "N/A",
) -> DataFrame:
    """Read delimited text with an explicit schema.

    Headers are dropped in every file (not only the first), quoted fields may hold the
    separator, and ``null_value`` marks a missing field. Fields that do not parse as their
    declared type become null instead of failing the job.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("nullValue", null_value)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str | list[str], infer: bool = True, sep: str = ",") -> DataFrame:
    """Read headed CSV with inferred types, or with every column as text when ``infer`` is off.

    Inference costs an extra pass over the data; prefer ``read_delimited`` for large inputs.
    """
    return spark.read.option("header", True).option("sep", sep).option("inferSchema", infer).csv(path)


def read_json(spark: SparkSession, path: str | list[str], schema: T.StructType | None = None, multiline: bool = True) -> DataFrame:
    """Read JSON records; a multi-line document is parsed whole, one file per task."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Full scan of a database table split into ``num_partitions`` range queries on a numeric key.

    Every partition opens its own connection, so the scan runs in parallel on the executors
    instead of through one client process.
    """
    return spark.read.jdbc(
        url=url,
        table=table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions,
        properties=properties or {},
    )


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write headed CSV; ``single_file`` coalesces to one partition and is meant for small results."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", header)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .csv(path)
    )


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON lines, one record per line."""
    df.write.mode(mode).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path)


def _as_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def write_keyed_text(
    df: DataFrame,
    path: str,
    keys: list[str],
    values: list[str] | None = None,
    mode: str = "errorifexists",
    tuples: bool = False,
) -> None:
    """Write ``key<TAB>value`` lines sorted by key, or with ``tuples`` one ``(a,b,...)`` per line.

    Keys are joined with tabs, as are values; nulls print as empty fields. The sort is a
    range-partitioned global sort, so every output file is ordered and the files are in
    key order.
    """
    values = values if values is not None else [c for c in df.columns if c not in keys]
    fields = [_as_text(F.col(c)) for c in [*keys, *values]]
    line = F.concat(F.lit("("), F.concat_ws(",", *fields), F.lit(")")) if tuples else F.concat_ws("\t", *fields)
    df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).select(line.alias("value")).write.mode(mode).text(path)


def sql_over_views(spark: SparkSession, query: str, **views: DataFrame) -> DataFrame:
    """Register DataFrames as temporary views under the given names and run ``query`` over them."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(query)
