"""New columns for every row of a table, worked out in tasks from Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

_TYPES = {
    "boolean": pa.bool_(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()), "array<long>": pa.list_(pa.int64()),
}


def add_columns(rows: DataFrame, new: dict[str, str], compute: Callable[..., Sequence], carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``carried`` columns and ``new`` ones, whose types are given by name.

    ``compute`` gets the other columns of a batch as lists, in order, and returns the new columns. What is carried
    never becomes a Python or NumPy value, so 64-bit ids stay exact beside nulls.
    """
    read = [c for c in rows.columns if c not in carried]

    def run(batches):
        for b in batches:
            found = compute(*(b.column(c).to_pylist() for c in read)) if b.num_rows else [[] for _ in new]
            arrays = [pa.array(x, _TYPES[kind], from_pandas=False) for x, kind in zip(found, new.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in carried), *arrays], names=[*carried, *new])

    schema = [f"`{name}` {kind}" for name, kind in rows.select(*carried).dtypes] + [f"`{name}` {kind}" for name, kind in new.items()]
    return rows.mapInArrow(run, ", ".join(schema))
