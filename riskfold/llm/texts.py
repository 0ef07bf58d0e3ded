"""Shared pieces of the text operators: reading the tables, running a Python function per text, drawing a bounded sample.

Every operator that needs Python takes one text column through an Arrow-batched
column function.  All other columns of a row stay on the JVM, so extra columns
cost nothing and may have any name.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.session import work_root

#: Results of so many texts leave Python together, which bounds what a worker holds.
ROWS_AT_A_TIME = 500
ARROW_TYPES = {
    "boolean": pa.bool_(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64(),
    "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()), "array<float>": pa.list_(pa.float32()),
    "array<string>": pa.list_(pa.string()),
}


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def per_text(make: Callable[[], Callable], fields: str, raw: bool = False) -> Callable[..., Column]:
    """A column function that turns each text into a struct.

    ``make()`` runs once per task and returns a function of one text that gives
    a tuple with a value for each of ``fields`` ("n long, digest string").  The
    function gets a str (bytes when ``raw``), or None for a null text.  Bytes
    that are not valid UTF-8 become the replacement character.  Further columns
    of the call reach the function as further arguments.
    """
    names, types = zip(*(field.strip().split(" ") for field in fields.split(",")))
    arrow = [ARROW_TYPES[kind] for kind in types]

    def structs(answer: Callable, columns: tuple[pa.Array, ...]) -> pa.StructArray:
        rows = []
        for value, *more in zip(*columns):
            data = value.as_py()
            rows.append(answer(data if raw or data is None else data.decode("utf-8", "replace"),
                               *(item.as_py() for item in more)))
        values = zip(*rows) if rows else [[] for _ in arrow]
        return pa.StructArray.from_arrays([pa.array(v, kind) for v, kind in zip(values, arrow)], names=list(names))

    def of_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from of_columns((batch,) for batch in batches)

    def of_columns(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        answer = make()
        for batch in batches:
            for start in range(0, len(batch[0]), ROWS_AT_A_TIME):
                yield structs(answer, tuple(column.slice(start, ROWS_AT_A_TIME) for column in batch))

    def apply(text: str | Column, *more: str | Column) -> Column:
        run, taken = (of_columns, Iterator[tuple[pa.Array, ...]]) if more else (of_text, Iterator[pa.Array])
        run.__annotations__ = {"batches": taken, "return": Iterator[pa.Array]}
        function = F.arrow_udf(run, "struct<" + ", ".join(f"{n}: {t}" for n, t in zip(names, types)) + ">")
        return function((F.col(text) if isinstance(text, str) else text).cast("binary"), *more)

    return apply


def parts(text: str | bytes, separator: re.Pattern, size: int = 1 << 20) -> Iterator[str | bytes]:
    """A text in parts of about ``size``, each but the last ending with a separator; bounds what a long text takes."""
    start = 0
    while start < len(text):
        border = separator.search(text, start + size)
        stop = border.end() if border else len(text)
        yield text[start:stop]
        start = stop


def fold(key: str, parts: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def bounded_sample(rows: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``group``, or all where there are fewer.

    Rows are chosen by a hash of ``key``, so a run repeats the last one's choice.
    One small aggregate counts the groups; nothing is sorted or gathered.
    """
    share = rows.groupBy(group).agg((F.lit(float(most)) / F.count("*")).alias("_share")).collect()
    wanted = F.lit(0.0)
    for row in share:
        wanted = F.when(F.col(group).eqNullSafe(F.lit(row[group])), F.lit(row["_share"])).otherwise(wanted)
    return rows.filter(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_003)) < wanted * 1_000_003)


def labelled_sample(marks: DataFrame, label: str, key: str, text: str, most: int,
                    documents: DataFrame | None = None) -> DataFrame:
    """A bounded sample of labelled texts: key, label, text.  Rows without a label are left out.

    ``documents`` holds the texts when ``marks`` does not.  Then only ids are
    sampled first; these are few by construction, so they are broadcast and no
    text is shuffled.
    """
    marks = marks.filter(F.col(label).isNotNull())
    if documents is None:
        return bounded_sample(marks.select(key, label, text), label, key, most)
    return documents.select(key, text).join(F.broadcast(bounded_sample(marks.select(key, label), label, key, most)), key)


def join_groups(rows: DataFrame, groups: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join many rows to one row per group, where a group may hold a large share of the rows.

    The groups come from an aggregate and lie in its partitions; dealing them out
    anew gives both sides a shuffle of their own, which lets adaptive execution
    split the partition of a large group among tasks.
    """
    return rows.join(groups.hint("rebalance"), on, how)


def checkpoints(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` write to the shared folder that the session names in ``spark.checkpoint.dir``."""
    work_root(spark)


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
