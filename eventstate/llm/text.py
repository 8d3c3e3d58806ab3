"""Small helpers shared by the text operations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstate.operators.lineage import saved, shared_folder

#: One run of ASCII white space, as Java and Python patterns both read it.
WHITE = r"[\x20\x09-\x0D]+"
#: One word: a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder, which takes less space than a checkpoint of many rows."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups_evenly(rows: DataFrame, groups: DataFrame, on: list[str], shares: int = 1000) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, some of which may hold a large part of all rows.

    ``groups`` has one row for each value of ``on`` and tells in ``places`` how
    many rows belong to it.  The rows of a group with more than one in ``shares``
    of them all are dealt out over copies of the group.  There are fewer such
    groups than ``shares``, so their keys may be broadcast.
    """
    groups = saved(groups)
    total = groups.agg(F.sum("places")).first()[0] or 1
    copies = F.ceil(F.col("places") * shares / total).cast("int")
    common = groups.where(copies > 1).select(*on, copies.alias("_copies"))
    dealt = rows.join(F.broadcast(common), on, "left").withColumn(
        "_copy", F.coalesce(F.pmod(F.xxhash64(*rows.columns), "_copies"), F.lit(0)).cast("int")
    )
    copied = groups.withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    return dealt.join(copied, [*on, "_copy"]).drop("_copies", "_copy", "places")


def by_rows(
    schema: pa.Schema, handle: Callable[[Iterable[tuple]], Iterable[tuple]], most_rows: int = 1024
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that feeds a partition's rows to ``handle`` one by one.

    ``handle`` takes an iterator over the whole partition and yields output
    rows; they leave in batches of at most ``most_rows``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield from zip(*(column.to_pylist() for column in part.columns), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for row in handle(rows(batches)):
            held.append(row)
            if len(held) >= most_rows:
                yield _batch(schema, held)
                held = []
        if held:
            yield _batch(schema, held)

    return run


def _batch(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, type=field.type) for values, field in zip(columns, schema, strict=True)], schema=schema
    )
