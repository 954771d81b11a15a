"""Running a function over whole texts in bounded numpy-sized chunks inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes handled at once in a task; a longer text is a chunk of its own.
CHUNK_BYTES = 2_000_000


def map_texts(docs: DataFrame, id_col: str, text_col: str, fn: Callable[[list[bytes]], dict], fields: str,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Add columns that ``fn`` computes from a list of texts (UTF-8 bytes, NULL as empty).

    ``fn`` returns, for each name in ``fields`` (a DDL string), one value per text. The
    result has ``id``, the columns of ``keep`` and those of ``fields``, one row per input
    row. Memory follows ``CHUNK_BYTES`` or the longest text, not the partition.
    """
    source = docs.select(F.col(id_col).alias("id"), *keep, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("__text"))
    schema = source.drop("__text").schema
    for field in docs.sparkSession.createDataFrame([], fields).schema:
        schema = schema.add(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches):
            made = fn(texts)
            kept = [rows.column(i) for i, name in enumerate(rows.schema.names) if name != "__text"]
            names = [name for name in rows.schema.names if name != "__text"]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(made[n]) for n in schema.names[len(names):])], names=schema.names)

    return source.mapInArrow(run, schema)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "__text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut record batches into runs of rows whose texts hold about ``CHUNK_BYTES``."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).to_pylist()
        start, size = 0, 0
        for i, text in enumerate(texts):
            if i > start and size + len(text) > CHUNK_BYTES:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(text)
        if texts:
            yield batch.slice(start), texts[start:]


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive runs of ``values``; a run may be empty."""
    ends = np.cumsum(lengths)
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.int64), np.cumsum(values, axis=0, dtype=np.int64)])
    return total[ends] - total[ends - lengths]
