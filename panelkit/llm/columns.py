"""Add columns computed from whole texts by a Python function, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_text_columns(docs: DataFrame, added: str, make: Callable[[], Callable[[pa.Array], list]],
                      text: str = "text", keep_text: bool = True, rows: int | None = None) -> DataFrame:
    """Add the columns that ``added`` declares, e.g. ``n long, labels string``, to every row.

    Each task calls ``make()`` once and then the function it returns on each batch's text column; that
    gives one list or Arrow array per added column. Columns of ``docs`` with the name of an added one
    are replaced, and all others pass through. Without ``keep_text`` the text stays in the task, which
    saves sending it back. ``rows`` limits how many rows are computed at a time, for columns much larger
    than the texts.
    """
    schema = T.StructType.fromDDL(added)
    passed = [c for c in docs.columns if c not in schema.names and (keep_text or c != text)]
    # unique names, whatever the table's own are
    inputs = docs.select(F.col(f"`{text}`").alias("c0"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(passed, 1)])
    out = T.StructType([*inputs.schema.fields[1:], *schema.fields])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        kinds = [pa.from_numpy_dtype("int64") if isinstance(f.dataType, T.LongType) else None for f in schema.fields]
        parts = (b.slice(at, rows) for b in batches for at in range(0, len(b), rows)) if rows else batches
        for batch in parts:
            found = [v if isinstance(v, pa.Array) else pa.array(v, k)
                     for v, k in zip(compute(batch.column(0)), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *found], out.names)

    found = inputs.mapInArrow(apply, out)
    return found.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(passed, 1)], *schema.names)
