"""Which columns data files declare, read by executors in one job for any number of files."""

from __future__ import annotations

import csv
import io
import json
import re
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import SparkSession

#: Spark's names of the types that Parquet files store, by their Arrow names.
TYPE_NAMES = {
    "int8": "tinyint", "int16": "smallint", "int32": "int", "int64": "bigint", "float": "float", "double": "double",
    "bool": "boolean", "string": "string", "large_string": "string", "date32[day]": "date", "binary": "binary",
}
FILES_A_TASK = 64
_HEADER_BYTES = 1 << 16

Columns = tuple[tuple[str, str], ...]


def _type_name(kind: pa.DataType) -> str:
    return TYPE_NAMES.get(str(kind)) or re.sub(r"^decimal\d*\((\d+), (\d+)\)$", r"decimal(\1,\2)", str(kind))


def _declared_columns(uri: str, fmt: str) -> list[tuple[str, str]]:
    """Names and types in a Parquet footer, or the names in the first line of a CSV file as text columns."""
    from pyarrow import fs, parquet

    store, path = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    if fmt == "parquet":
        with store.open_input_file(path) as file:
            return [(field.name, _type_name(field.type)) for field in parquet.read_schema(file)]
    with store.open_input_stream(path) as stream:  # unpacks compressed files by their name
        line = io.StringIO(stream.read(_HEADER_BYTES).decode("utf-8-sig", "replace"))
    return [(name, "string") for name in next(csv.reader(line), [])]


def _read_footers(batches: Iterator[pa.RecordBatch], fmt: str) -> Iterator[pa.RecordBatch]:
    """The files of each name that declare their columns alike, a row each; ``columns`` is null if they can't be opened."""
    groups: dict[tuple[str, str | None], list[str]] = {}
    for batch in batches:
        for name, uri in zip(batch.column("name").to_pylist(), batch.column("file").to_pylist(), strict=True):
            try:
                columns = json.dumps(_declared_columns(uri, fmt))
            except (OSError, ImportError, pa.ArrowInvalid):  # a store that only Spark's own readers can open
                columns = None
            groups.setdefault((name, columns), []).append(uri)
    if groups:
        names, columns = zip(*groups, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(columns, pa.string()), pa.array(list(groups.values()))], names=["name", "columns", "files"])


def declared_columns(spark: SparkSession, files: Mapping[str, Iterable[str]], fmt: str = "parquet") -> dict[str, dict[Columns, list[str]]]:
    """For each name in ``files``, every way in which its files declare their columns, and the files that do so.

    One job reads the footers or first lines of all files.  Files in a store that executors can't open by
    themselves are opened with Spark's reader, one by one.
    """
    found: dict[str, dict[Columns, list[str]]] = {name: {} for name in files}
    listed = [(name, file) for name, own in files.items() for file in own]
    if not listed:
        return found
    rows = spark.createDataFrame(pa.table({"name": [name for name, _ in listed], "file": [file for _, file in listed]}))
    if len(listed) > FILES_A_TASK:
        rows = rows.repartition(min(len(listed) // FILES_A_TASK, 1000))
    groups = rows.mapInArrow(lambda batches: _read_footers(batches, fmt), "name string, columns string, files array<string>").collect()

    def by_spark(file: str) -> str:
        reader = spark.read.option("header", True) if fmt == "csv" else spark.read
        return json.dumps([(f.name, f.dataType.simpleString()) for f in reader.format(fmt).load(file).schema])

    with ThreadPoolExecutor(max_workers=16) as pool:
        for name, columns, own in groups:
            for text, part in [(columns, own)] if columns else zip(pool.map(by_spark, own), ([file] for file in own), strict=True):
                found[name].setdefault(tuple(map(tuple, json.loads(text))), []).extend(part)
    return found
