"""Running a Python function over every text of a table, in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Rows turned into Python objects at a time; bounds a worker's memory when many texts are long.
ROWS_AT_ONCE = 128

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[ \t-\r]+"


def _values(column: pa.Array) -> list:
    """The column as Python values; arrays of numbers are converted without an object for each cell."""
    if not (pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type)) or column.values.null_count:
        return column.to_pylist()
    cells, ends = column.values.to_numpy(), column.offsets.to_numpy()
    return [cells[a:b].tolist() if known else None for a, b, known in zip(ends, ends[1:], column.is_valid().to_pylist())]


def map_values(
    frame: DataFrame,
    keep: Sequence[str],
    value: Column,
    make: Callable[[], Callable],
    fields: Sequence[T.StructField],
) -> DataFrame:
    """Return the ``keep`` columns of ``frame`` beside what a function makes of ``value``.

    ``make`` is called once in each task and returns the function, which gets
    one value (None for null) and returns a tuple with one entry per field.
    """
    data = frame.select(*keep, value.alias("__value"))
    kept = [f for f in data.schema.fields[:-1]]
    names = [f.name for f in [*kept, *fields]]
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows = [work(v) for v in _values(part.column(part.num_columns - 1))]
                made = [pa.array(list(c), type=t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=names)

    return data.mapInArrow(run, T.StructType([*kept, *fields]))


def sha256_hex(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a string column's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def in_training_part(doc_id: Column) -> Column:
    """True for the two thirds of documents whose labels may be learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1
