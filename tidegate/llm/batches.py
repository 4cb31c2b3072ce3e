"""Process columns with NumPy and Arrow inside tasks, slicing batches to bound worker memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tidegate.execution import column
from tidegate.llm.frames import set_default_batch_size
from tidegate.storage.scratch import unique_id

SLICE_BYTES = 2**20


def map_values(
    df: DataFrame,
    value: Column,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    schema: str,
    keep: Sequence[str],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `compute` to `value` and return the `keep` columns plus the computed `schema` columns.

    `compute` receives one slice of non-null strings or lists and returns one array per column.
    """
    set_default_batch_size(df.sparkSession)
    computed_schema = StructType.fromDDL(schema)
    keep = [name for name in keep if name.lower() not in computed_schema.names]
    input_df = df.select(
        [col.alias(unique_id()) for col in (*map(column, keep), value)]
    )
    output_schema = StructType([*input_df.schema.fields[:-1], *computed_schema.fields])

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_size):
            yield pa.record_batch(
                [*batch.columns[:-1], *compute(batch.columns[-1])], output_schema.names
            )

    return input_df.mapInArrow(map_batches, output_schema).toDF(
        *keep, *computed_schema.names
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches on row boundaries, to about `size` bytes or list items in the last column."""
    for batch in batches:
        values = batch.columns[-1]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        slice_ids = np.cumsum(length_fn(values).to_numpy(), dtype=np.int64) // size
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)
    pa.default_memory_pool().release_unused()
