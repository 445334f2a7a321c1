"""Count values in rows already clustered by key, without a hash table over the whole partition."""

from collections.abc import Callable, Iterator
from itertools import batched, groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_COUNTS_PER_BATCH = 1000


def count_runs(
    df: DataFrame, key: str, **columns: Callable[[pa.RecordBatch], pa.Array]
) -> DataFrame:
    """Compute `n_rows` and exact `n_distinct` per `column` for each run of rows with the same string `key`.

    As in SQL, nulls are not counted. Transferring a value to Python costs more than counting it, so `df`
    should be narrow: each function in `columns` derives its values from a batch, and only a run's first
    row needs a key, since a null key continues the run. A task holds one run's values at a time.
    """

    def iter_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, dict[str, pa.Array]]]:
        run_key = None
        for batch in batches:
            values = {column: extract(batch) for column, extract in columns.items()}
            runs = pc.run_end_encode(batch[key])
            keys = zip([0, *runs.run_ends.tolist()], runs.values.to_pylist())
            key_by_start = {0: run_key} | {
                start: key_value for start, key_value in keys if key_value is not None
            }
            for run_key, (start, end) in zip(
                key_by_start.values(), pairwise([*key_by_start, len(batch)])
            ):
                yield run_key, {column: values[column][start:end] for column in columns}

    def aggregate_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, str, int, int]]:
        for run_key, segments in groupby(
            iter_segments(batches), lambda segment: segment[0]
        ):
            partials_by_column = {column: [] for column in columns}
            for _, segment in segments:
                for column, values in segment.items():
                    partials_by_column[column].append(
                        (len(values) - values.null_count, values.unique())
                    )
            for column, partials in partials_by_column.items():
                counts, values = zip(*partials)
                distinct = (
                    values[0] if len(values) == 1 else pa.chunked_array(values).unique()
                )
                yield run_key, column, sum(counts), len(distinct) - distinct.null_count

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(aggregate_runs(batches), _COUNTS_PER_BATCH):
            yield pa.record_batch(
                list(zip(*chunk)), [key, "column", "n_rows", "n_distinct"]
            )

    schema = f"{key} string, column string, n_rows long, n_distinct long"
    return df.mapInArrow(count_partition, schema)
