"""SHA-256 of texts joined in order, one text in memory at a time."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def joined_sha256(df: DataFrame, by: Sequence[str], order: Sequence[str], text: str,
                  separator: str) -> DataFrame:
    """One row for each group of ``by`` with ``sha256``: the hash of its texts joined in order.

    A hash reads its input from front to back, so the texts of a group stream through one
    task, sorted by Spark; the task holds one Arrow batch and the state of one hash. Send long
    lists as a few longer texts. NULL texts count as empty, NULL is a group of its own, and an
    empty table gives no rows.
    """
    glue = separator.encode()
    fields = [df.schema[c] for c in by]

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for *key, value in zip(*(column.to_pylist() for column in batch.columns)):
                if state is None or key != current:
                    if state is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                else:
                    state.update(glue)
                state.update((value or "").encode())
            yield _batch(done)
        if state is not None:
            yield _batch([(*current, state.hexdigest())])

    schema = T.StructType([*fields, T.StructField("sha256", T.StringType())])
    types = [_ARROW[type(f.dataType)] for f in schema]

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(types)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

    ordered = df.repartition(*by).sortWithinPartitions(*by, *order).select(*by, text)
    return ordered.mapInArrow(hashes, schema)


_ARROW = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string()}
