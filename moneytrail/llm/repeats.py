"""Removal of passages that occur elsewhere: repeated windows of consecutive words.

Each window of ``k`` words has a minimiser, the least hash among its short word
groups.  Neighbouring windows mostly share it, and equal windows always do, so
a run of windows with one minimiser (a super-k-mer) travels as one packed string
of window fingerprints to the minimiser's bucket.  There, sorting finds for each
fingerprint every place but the first.

Before anything is shuffled, each batch of some megabytes drops the windows that it
has already seen itself, so a passage that fills a large part of the corpus
reaches its bucket once per batch and not once per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import map_batches
from .words import mix, runs, slices, text_buffers, whole_buckets, window_hashes, window_minimum, word_hashes

WINDOW = 20
GROUP = 4
_HEADER = np.dtype([("doc", "<i8"), ("start", "<i4"), ("n", "<i4")])
#: Text that a task looks at in one go; bounds its memory.
BATCH_BYTES = 8 << 20


def _ranges(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join window starts, sorted by document and start, into (doc, first, number) of consecutive ones."""
    if not len(doc):
        return doc, start, start
    first = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)])
    return doc[first], start[first], np.diff(np.r_[first, len(doc)])


def _later(prints: np.ndarray) -> np.ndarray:
    """Marks every fingerprint that occurs before in the array."""
    order = np.argsort(prints, kind="stable")
    later = np.zeros(len(prints), dtype=bool)
    s = prints[order]
    later[order[1:]] = s[1:] == s[:-1]
    return later


def _pack(k: int, group: int, n_buckets: int):
    """Documents to packed super-k-mers, and to ranges of windows repeated within the batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (part for batch in batches for part in slices(batch, "text", BATCH_BYTES)):
            t = pa.Table.from_batches([b]).sort_by("doc_id")
            ids = t["doc_id"].to_numpy().astype(np.int64)
            words, at = word_hashes(t["text"])
            n_windows = np.maximum(np.diff(at) - k + 1, 0)
            start = runs(n_windows)
            where = np.repeat(at[:-1], n_windows) + start
            doc = np.repeat(ids, n_windows)
            prints = window_hashes(words, k)[where]
            least = window_minimum(window_hashes(words, group), k - group + 1)[where]
            later = _later(prints)
            d, s, n = _ranges(doc[later], start[later])
            yield _rows(d % n_buckets, None, d, s, n)
            doc, start, prints, least = (x[~later] for x in (doc, start, prints, least))
            if not len(doc):
                continue
            first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)])
            size, bucket = np.diff(np.r_[first, len(doc)]), (mix(least[first]) % np.uint64(n_buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")  # one packed row per bucket and batch
            head = np.zeros(len(first), dtype=_HEADER)
            head["doc"], head["start"], head["n"] = doc[first], start[first], size
            head, size = head[order], size[order]
            prints = prints[np.repeat(first[order], size) + runs(size)]
            cut = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0])
            heads, tails = np.r_[cut, len(order)], np.r_[0, np.cumsum(size)][np.r_[cut, len(order)]]
            packed = [
                head[heads[i] : heads[i + 1]].tobytes() + prints[tails[i] : tails[i + 1]].tobytes() for i in range(len(cut))
            ]
            yield _rows(bucket[order][cut], (packed, np.diff(heads)), None, None, None)

    return run


_PACKED = "bucket long, packed binary, n_runs int, doc_id long, first int, n int"


def _rows(bucket, packed, doc, first, n) -> pa.RecordBatch:
    size, none = len(bucket), lambda t: pa.nulls(len(bucket), t)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(bucket, pa.int64()),
            pa.array(packed[0], pa.binary()) if packed else none(pa.binary()),
            pa.array(packed[1], pa.int32()) if packed else none(pa.int32()),
            none(pa.int64()) if packed else pa.array(doc, pa.int64()),
            none(pa.int32()) if packed else pa.array(first, pa.int32()),
            none(pa.int32()) if packed else pa.array(n, pa.int32()),
        ],
        ["bucket", "packed", "n_runs", "doc_id", "first", "n"],
    )


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of windows that occur earlier; buckets arrive one after the other, and only some are held at a time."""
    for part in whole_buckets(batches, "packed", BATCH_BYTES):
        yield from _find_in(part)


def _find_in(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    heads, prints = [], []
    for b in batches:
        b = b.select(["packed", "n_runs", "doc_id", "first", "n"])
        yield b.filter(b["packed"].is_null()).select(["doc_id", "first", "n"])
        for packed, n_runs in zip(b["packed"], b["n_runs"]):
            if packed.is_valid:
                data = packed.as_buffer()
                heads.append(np.frombuffer(data, _HEADER, n_runs.as_py()))
                prints.append(np.frombuffer(data, np.uint64, offset=n_runs.as_py() * _HEADER.itemsize))
    if heads:
        head, values = np.concatenate(heads), np.concatenate(prints)
        del heads, prints
        begins = np.cumsum(head["n"]) - head["n"]
        order = np.lexsort((head["start"], head["doc"]))
        head, begins = head[order], begins[order]
        inside = runs(head["n"])
        later = _later(values[np.repeat(begins, head["n"]) + inside])
        doc, start = np.repeat(head["doc"], head["n"])[later], (np.repeat(head["start"], head["n"]) + inside)[later]
        d, s, n = _ranges(doc, start)
        yield pa.RecordBatch.from_arrays([pa.array(d), pa.array(s.astype(np.int32)), pa.array(n.astype(np.int32))], ["doc_id", "first", "n"])


def repeated_windows(docs: DataFrame, k: int = WINDOW, group: int = GROUP) -> DataFrame:
    """Ranges of windows of ``k`` words that start earlier elsewhere: doc_id, first (word position) and n (windows)."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    n_buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = map_batches(texts, _pack(k, group, n_buckets), _PACKED)
    return map_batches(packed.repartition("bucket").sortWithinPartitions("bucket"), _find, "doc_id long, first int, n int")


def remove_repeats(docs: DataFrame, k: int = WINDOW) -> DataFrame:
    """Remove every word covered by a window of ``k`` words that also starts earlier.

    Earlier means in a document of smaller doc_id, or before in the same one;
    windows are judged on the texts as given.  Returns doc_id, n_words, n_removed,
    kept_text (kept words joined by single spaces) and kept_sha256 (of that text).
    A null text has no words.  doc_id identifies a document: rows without it are
    left out, and of rows that repeat it, each loses what any of them repeats.
    Other columns are ignored; no rows give no rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data, at = text_buffers(b.column(1))
            rows = []
            for s, e, found in zip(at[:-1], at[1:], b.column(2).to_pylist()):
                words = data[s:e].tobytes().split()
                n = len(words)
                if found:
                    change = np.zeros(n + k + 1, dtype=np.int64)
                    for r in found:
                        change[min(r["first"], n)] += 1
                        change[min(r["first"] + r["n"] + k - 1, n)] -= 1
                    words = [w for w, c in zip(words, np.cumsum(change).tolist()) if not c]
                kept = b" ".join(words)
                rows.append((n, n - len(words), kept, hashlib.sha256(kept).hexdigest()))
            n, removed, text, digest = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(text, pa.binary()), pa.array(digest, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    found = repeated_windows(docs, k).groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("found"))
    rows = map_batches(
        texts.join(found, "doc_id", "left"), cut, "doc_id long, n_words long, n_removed long, kept_text binary, kept_sha256 string"
    )
    return rows.withColumn("kept_text", F.col("kept_text").cast("string"))
