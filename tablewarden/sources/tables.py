"""Reading and writing declared tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewarden.model import Schema, Table
from tablewarden.sources.files import data_files
from tablewarden.sources.footers import Columns, declared_columns

#: Reader and writer options with which CSV keeps every text: quotes are doubled, quoted fields may hold line
#: breaks, an empty field is NULL and a quoted empty one is empty text.  Such a file is read by one task.
WHOLE_CSV = {"escape": '"', "multiLine": True, "lineSep": "\n", "nullValue": "\u0001", "emptyValue": ""}
WHOLE_CSV_OUTPUT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": '""'}


class SchemaMismatch(ValueError):
    """A stored file does not have the declared columns and types."""


def simple_type_name(dtype: T.DataType) -> str:
    """Short SQL name of a type: bigint, int, string, date, boolean, decimal(p,s)."""
    return dtype.simpleString()


def _check_stored_columns(found: Columns, table: Table, path: str) -> None:
    have = {name.lower(): kind for name, kind in found}
    want = {f.name: simple_type_name(f.dataType) for f in table.struct(stored=True)}
    problems = []
    for name, kind in want.items():
        if name not in have:
            problems.append(f"missing column {name}")
        elif have[name] != kind:
            problems.append(f"column {name} is {have[name]}, declared {kind}")
    for name in have:
        if name not in want:
            problems.append(f"undeclared column {name}")
    if not problems and list(have) != list(want):
        problems.append(f"columns are in the order {', '.join(have)}")
    if problems:
        raise SchemaMismatch(f"{table.name} at {path}: " + "; ".join(problems))


def _check_files(spark: SparkSession, paths: Mapping[str, str], schema: Mapping[str, Table]) -> None:
    """Fail unless every file of every table has the declared columns."""
    files = {name: data_files(spark, path) for name, path in paths.items()}
    for name, found in declared_columns(spark, files).items():
        for columns, own in found.items():
            _check_stored_columns(columns, schema[name], min(own))


def read_table(
    spark: SparkSession,
    path: str,
    table: Table,
    fmt: str = "parquet",
    strict: bool = True,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read one declared table with its explicit schema, never an inferred one.

    Parquet is read with the declared stored schema (raw text columns stay
    text).  With ``strict`` any file whose columns, order or types differ from the
    declaration fails the job instead of being read; the check reads only file
    metadata.  CSV and JSON are read as text so that conversion can report bad
    values, and columns that the files omit stay omitted so that defaults apply.
    ``options`` go to Spark's reader, for example :data:`WHOLE_CSV`.
    """
    if fmt == "parquet":
        if strict:
            _check_files(spark, {table.name: path}, {table.name: table})
        return spark.read.schema(table.struct(stored=True)).parquet(path)
    if fmt == "csv":
        df = _read_csv(spark, path, table, options or {})
    elif fmt == "json":
        df = spark.read.options(**(options or {})).option("primitivesAsString", True).json(path)
    else:
        raise ValueError(f"unsupported format {fmt}")
    present = {c.lower(): c for c in df.columns}
    unknown = [c for c in present if c not in table.column_names]
    if strict and unknown:
        raise SchemaMismatch(f"{table.name} at {path}: undeclared columns {unknown}")
    return df.select([F.col(present[c]).alias(c) for c in table.column_names if c in present])


def _read_csv(spark: SparkSession, path: str, table: Table, options: Mapping[str, object]) -> DataFrame:
    """All CSV files under ``path`` by the column names in their own headers, whatever the order.

    Files that list the same columns in another order are read apart.  Files that lack a column which others
    have fail: its default would be right for them, but not for the others' NULLs.
    """
    headers: dict[tuple[str, ...], list[str]] = {}
    for columns, files in declared_columns(spark, {table.name: data_files(spark, path)}, "csv")[table.name].items():
        headers.setdefault(tuple(name.lower() for name, _ in columns), []).extend(files)
    headers.pop((), None)  # files without a line
    if not headers:
        return spark.range(0).select()
    if len({tuple(sorted(header)) for header in headers}) > 1 or any(len(set(header)) < len(header) for header in headers):
        raise SchemaMismatch(f"{table.name} at {path}: the files list different columns: {sorted(headers)}")
    first, *others = sorted(headers)
    read = lambda header: spark.read.schema(T.StructType([T.StructField(name, T.StringType()) for name in header])).options(**options).option("header", True).csv(headers[header])
    return reduce(DataFrame.unionByName, map(read, others), read(first))


def read_dataset(
    spark: SparkSession, data_dir: str, schema: Schema, names: list[str] | tuple[str, ...]
) -> dict[str, DataFrame]:
    """Read the named tables of a dataset folder laid out as ``<table>.parquet``.

    One job checks the columns of all their files.
    """
    paths = {name: f"{data_dir}/{name}.parquet" for name in names}
    _check_files(spark, paths, {name: schema[name] for name in names})
    return {name: read_table(spark, path, schema[name], strict=False) for name, path in paths.items()}


def declared_order(df: DataFrame, table: Table) -> DataFrame:
    """Declared column order and types (columns must already be converted)."""
    return df.select([F.col(c.name).cast(c.spark_type).alias(c.name) for c in table.columns])


def write_table(df: DataFrame, path: str, table: Table, mode: str = "errorifexists") -> None:
    """Store rows with the declared column order and types as Parquet."""
    declared_order(df, table).write.mode(mode).parquet(path)
