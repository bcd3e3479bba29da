"""Run a Python function over the Arrow batches of some columns of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


def map_batches(
    frame: DataFrame,
    inputs: dict[str, str],
    function: Callable[[pa.RecordBatch], dict[str, object]],
    outputs: dict[str, str],
) -> DataFrame:
    """Rows that ``function`` makes from each batch of the input columns.

    ``inputs`` maps the names the function sees to columns of ``frame``, so other
    columns of the frame, whatever their names, never reach Python. ``outputs``
    maps each result column to its Spark type; the function returns a list or an
    Arrow array for each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = function(batch)
            yield pa.RecordBatch.from_arrays(
                [x if isinstance(x, pa.Array) else pa.array(x, ARROW_TYPES[outputs[k]]) for k, x in made.items()],
                names=list(made),
            )

    schema = ", ".join(f"`{k}` {v}" for k, v in outputs.items())
    return frame.select([F.col(f"`{c}`").alias(k) for k, c in inputs.items()]).mapInArrow(run, schema)


def rewrite_texts(frame: DataFrame, text: str, function: Callable[[str | None], str | None]) -> DataFrame:
    """``frame`` with every value of its text column replaced by ``function`` of it; other columns pass as they are."""
    at = frame.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([function(t) for t in batch.column(at).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays(
                [texts if i == at else c for i, c in enumerate(batch.columns)], names=batch.schema.names
            )

    return frame.mapInArrow(run, frame.schema)


def utf8_values(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A text column as UTF-8 bytes, which split and compare faster than ``str``."""
    return batch.column(batch.schema.get_field_index(name)).cast(pa.binary()).to_pylist()


def type_of(frame: DataFrame, column: str) -> str:
    """The Spark type of a column, as DDL."""
    return frame.schema[column].dataType.simpleString()
