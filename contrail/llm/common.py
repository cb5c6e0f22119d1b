"""Helpers shared by the text operators: stored intermediate tables, bounded samples, array columns."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import scratch_path

#: What separates words: space and the control characters 9 to 13.
SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACES = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    Cuts lineage: whatever reads the result again reads files that outlive any
    executor, instead of computing ``df`` anew.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str = "_row") -> DataFrame:
    """``docs`` with a number of its own for every row, the same each time the rows are read.

    It is made of the file that a row lies in and its place there, so ids may
    be null or repeated. A table that is not read from files is written first.
    """
    try:
        files = docs.select(F.col("_metadata.file_path").alias("_file"))
    except AnalysisException:
        docs = stored(docs, "numbered")
        files = docs.select(F.col("_metadata.file_path").alias("_file"))
    # One row for each file.
    files = stored(files.distinct().withColumn("_number", F.row_number().over(Window.orderBy("_file")).cast("long")), "files")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    return placed.join(F.broadcast(files), "_file").select(*docs.columns, F.shiftleft("_number", 40).bitwiseOR(F.col("_place")).alias(name))


def sample_by_hash(keys: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of ``key``; the same rows on every run.

    A table of up to ``most`` rows is returned whole. Beyond that the hash
    threshold aims four standard deviations below the bound, so the sample
    stays within it.
    """
    total = keys.count()
    if total <= most:
        return keys
    aim = max(1.0, most - 4 * most**0.5)
    return keys.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) < int(aim / total * (1 << 30)))


def tidied(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run`` for ``mapInArrow``, giving back a task's memory when it ends.

    Python workers outlive their tasks, so what they keep is missing in later stages.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return whole


def in_pieces(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the text of each piece stays near ``most_bytes``; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum([len(x) for x in _buffers(batch.column(column))])
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + most_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()


def _buffers(texts: pa.Array) -> list[range]:
    """The byte range of each text, without copying any."""
    if not len(texts):
        return []
    wide = pa.types.is_large_string(texts.type)
    raw = texts.buffers()[1]
    edges = np.frombuffer(raw, dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return [range(a, b) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]


def list_column(rows_of: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one numpy array per row."""
    edges = np.zeros(len(rows_of) + 1, dtype=np.int32)
    np.cumsum([len(x) for x in rows_of], out=edges[1:])
    flat = np.concatenate(rows_of) if rows_of else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(flat, type=kind))


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join each row to its group, where single groups may hold a large share of all rows.

    ``groups`` has one row per ``key`` and its number of rows in ``size``. A
    group of over a thousandth of all rows is joined by broadcast, of which
    there can be no more than a thousand; the others are joined by key.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.broadcast(groups.where(F.col(size) * 1000 > total))
    if large.isEmpty():
        return rows.join(groups, key)
    usual = groups.where(F.col(size) * 1000 <= total)
    return rows.join(large, key).unionByName(rows.join(large, key, "left_anti").join(usual, key))
