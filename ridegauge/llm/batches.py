"""Arrow rebatching helpers that bound a task's memory use regardless of partition size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ridegauge.llm.arrays import byte_lengths, slice_by_size

# Bytes of text processed at a time. Vectorized code needs a few dozen bytes of memory per input byte.
SLICE_BYTES = 1 << 20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``SLICE_BYTES`` of ``column``."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch[column]), SLICE_BYTES):
            yield batch[row_slice]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    texts: Column,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``texts`` as an Arrow UDF, about ``slice_bytes`` at a time, without splitting any text.

    ``texts`` may also hold lists of token ids, in which case each id counts as one byte.
    """

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = (
                pc.list_value_length(batch)
                if pa.types.is_list(batch.type)
                else pc.binary_length(batch)
            )
            for row_slice in slice_by_size(sizes.fill_null(0).to_numpy(), slice_bytes):
                yield func(batch[row_slice])

    return arrow_udf(apply_in_slices, return_type)(texts)


def partial_sum_by_key(
    tables: Iterable[pa.Table], keys: Sequence[str], max_rows: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate non-key columns into sums by ``keys`` to send fewer rows to the JVM. Keys may still repeat."""
    buffered = []
    for table in tables:
        buffered.append(table)
        if sum(map(len, buffered)) > max_rows:
            buffered = [_sum_by_key(buffered, keys)]
            if len(buffered[0]) > max_rows // 2:
                yield from buffered.pop().to_batches()
    if buffered:
        yield from _sum_by_key(buffered, keys).to_batches()


def _sum_by_key(tables: list[pa.Table], keys: Sequence[str]) -> pa.Table:
    column_names = tables[0].column_names
    grouped = pa.concat_tables(tables).group_by(list(keys), use_threads=False)
    sums = grouped.aggregate(
        [(name, "sum") for name in column_names if name not in keys]
    )
    return pa.table(
        {name: sums[name if name in keys else f"{name}_sum"] for name in column_names}
    )
