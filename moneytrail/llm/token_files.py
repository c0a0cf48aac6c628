"""Token ids of a corpus as Parquet files that can be read selectively.

One row per document, in ascending doc_id order across and within files:

* ``doc_id``, ``n_tokens`` and ``start_in_task`` (tokens before it in its task's files)
  are plain columns, so positions can be looked up without reading any token;
* ``ids`` is a list column.  Pages are dictionary-encoded, or delta-encoded once
  a dictionary no longer pays, and small enough that the page indexes let a
  reader skip to the documents that a filter on doc_id keeps.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .bpe import BATCH_BYTES, Stretches, _byte_alphabet
from .storage import map_batches
from .words import slices

END_OF_TEXT = 0
ROW_GROUP_BYTES, PAGE_BYTES = 64 << 20, 256 << 10
#: Most files whose offsets (one small row each) are broadcast; beyond, Spark picks the join.
MOST_BROADCAST_FILES = 200_000


@lru_cache(maxsize=2)
def library_encoder(path: str) -> Stretches:
    """Whole-text encoder on the tokenizers library's merging model, kept by each Python worker."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model, characters = tokenizer.model, {b: c for c, b in _byte_alphabet().items()}

    def encode_piece(piece: str) -> list[int]:
        return [token.id for token in model.tokenize("".join(map(characters.__getitem__, piece.encode())))]

    return Stretches(encode_piece, {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()})


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode whole texts and write them to ``path`` in the format above.

    ``tokenizer`` is the path of a byte-level tokenizer file that every worker can
    read.  Every document ends with id 0.  A null text counts as empty and keeps
    only that end.  Null doc_ids come first; repeated rows are all written.  Other
    columns are ignored.  No rows give an empty, readable table.

    Texts are spread by ranges of doc_id and sorted before they are encoded, so
    that only texts are shuffled, and each range becomes one file.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, written = library_encoder(tokenizer), array("I", [END_OF_TEXT]).tobytes(), 0
        for b in (part for batch in batches for part in slices(batch, "text", BATCH_BYTES)):
            ids = [encoder(t or "") + end for t in b.column(1).to_pylist()]
            sizes = np.array([len(i) // 4 for i in ids], dtype=np.int64)
            ends = np.cumsum(sizes)
            values = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)
            starts = pa.array(ends - sizes + written)
            written += int(sizes.sum())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sizes), starts, lists], ["doc_id", "n_tokens", "start_in_task", "ids"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        map_batches(rows, encode, "doc_id long, n_tokens long, start_in_task long, ids array<int>")
        .write.option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of token files with ``start``: the number of ids of all documents before each one.

    Selecting some columns reads only those from storage; filters on doc_id skip
    row groups and pages.
    """
    rows = spark.read.parquet(path).withColumn("file", F.col("_metadata.file_name"))
    # A task may write several files; their documents go on where the last file's ended.
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("in_file"), F.min("start_in_task").alias("from"), (F.count("*") == F.count("doc_id")).alias("has_ids"), F.min("doc_id").alias("least"))
    before = Window.orderBy("has_ids", "least", "from").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = files.select("file", (F.coalesce(F.sum("in_file").over(before), F.lit(0)) - F.col("from")).alias("before_file"))
    if len(rows.inputFiles()) <= MOST_BROADCAST_FILES:
        files = F.broadcast(files)
    return rows.join(files, "file").select(
        "doc_id", (F.col("before_file") + F.col("start_in_task")).alias("start"), "n_tokens", "ids"
    )


def token_checksums(rows: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the crc32 of each document's ids as little-endian unsigned 32-bit integers."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = b.column(3)
            values, at = np.asarray(lists.values.cast(pa.int32())).astype("<i4", copy=False), lists.offsets.to_numpy()
            crc = [zlib.crc32(values[s:e].tobytes()) for s, e in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), b.column(2), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return map_batches(rows, checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
