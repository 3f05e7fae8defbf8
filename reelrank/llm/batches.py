"""Small helpers to run a Python function over text rows in bounded Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Texts handled at once inside a task. A slice ends at whichever comes first, so
# one very long text is a slice of its own and memory follows the longest text.
SLICE_ROWS = 512
SLICE_CHARS = 2_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of vocabulary file ``name`` in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(keys: list, texts: list[str]) -> Iterator[tuple[list, list[str]]]:
    """Cut a batch into runs of at most SLICE_ROWS rows and about SLICE_CHARS characters."""
    start = chars = 0
    for i, text in enumerate(texts):
        if i > start and (i - start >= SLICE_ROWS or chars + len(text) > SLICE_CHARS):
            yield keys[start:i], texts[start:i]
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield keys[start:], texts[start:]


def map_texts(docs: DataFrame, id_col: str, text_col: str, out: T.StructType,
              start: Callable[[], Callable[[Iterable], Iterator[dict]]]) -> DataFrame:
    """Run a per-partition function over (ids, texts) slices.

    ``start()`` runs once per task and returns a function that takes the
    iterator of slices and yields dicts of columns. A null text arrives as the
    empty string. ``out`` names the result columns and types.
    """
    rows = docs.select(F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    target = to_arrow_schema(out)

    def run(batches):
        def read():
            for batch in batches:
                yield from slices(batch.column(0).to_pylist(), batch.column(1).to_pylist())

        for columns in start()(read()):
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], type=f.type) for f in target], schema=target)

    return rows.mapInArrow(run, out)
