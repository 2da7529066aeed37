"""Work on the texts of a DataFrame in Python, batch by batch, without touching any other column."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20


def _slices(batch: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` whose texts have about ``limit`` bytes together, one row at least."""
    sizes = [0 if size is None else size for size in pc.binary_length(batch.column("text")).to_pylist()]
    first, total = 0, 0
    for k, size in enumerate(sizes):
        if k > first and total + size > limit:
            yield batch.slice(first, k - first)
            first, total = k, 0
        total += size
    if first < len(sizes):
        yield batch.slice(first)


def map_texts(docs: DataFrame, start: Callable[[], Callable[[list[bytes]], Sequence[pa.Array]]], added: str, keep_text: bool = True) -> DataFrame:
    """``docs`` with the columns ``added`` (a schema string), made from ``text``.

    Every task calls ``start`` once for a function that takes a list of UTF-8 texts, null ones as empty, and
    returns one array for each added column.  Columns of the same names are replaced.  All others stay
    in Arrow form, so a null in a column changes no other row's value.
    """
    fields = StructType.fromDDL(added)
    rows = docs.drop(*fields.names)
    kept = [f for f in rows.schema if keep_text or f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        names = [f.name for f in kept] + fields.names
        for batch in batches:
            for part in _slices(batch, SLICE_BYTES):
                texts = [text or b"" for text in part.column("text").cast(pa.binary()).to_pylist()]
                arrays = [part.column(f.name) for f in kept]
                yield pa.RecordBatch.from_arrays([*arrays, *make(texts)], names=names)

    return rows.mapInArrow(run, StructType(kept + fields.fields))
