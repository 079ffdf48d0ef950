"""Running functions over whole text columns in bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tableflow.llm.words import slices

Part = pa.RecordBatch


def map_slices(
    rows: DataFrame, text: str, function: Callable[[Part], Part], schema: StructType | str
) -> DataFrame:
    """``function`` applied to slices of ``rows`` that hold a few megabytes of texts each."""

    def run(batches: Iterator[Part]) -> Iterator[Part]:
        for batch in batches:
            for part in slices(batch, text):
                yield function(part)

    return rows.mapInArrow(run, schema)


def add_text_columns(
    docs: DataFrame,
    text: str,
    keep: Iterable[str],
    results: str,
    compute: Callable[[Part], list[pa.Array]],
    inputs: Iterable[str] = (),
) -> DataFrame:
    """Columns ``keep`` of ``docs`` and the columns ``compute`` makes from whole texts.

    ``compute`` gets a slice of rows with the columns ``text`` and ``inputs`` and returns one
    array per column of the DDL ``results``. A result column takes the place of a kept column
    of the same name.
    """
    added = StructType.fromDDL(results)
    names = [c for c in dict.fromkeys(keep) if c not in added.fieldNames()]
    schema = StructType([*(StructField(c, docs.schema[c].dataType) for c in names), *added])

    def extend(part: Part) -> Part:
        columns = [part.column(c) for c in names] + compute(part)
        return pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    needed = docs.select(*dict.fromkeys([*names, text, *inputs]))
    return map_slices(needed, text, extend, schema)
