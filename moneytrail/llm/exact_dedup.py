"""Exact deduplication by composable polynomial fingerprints.

Texts are equal when they are identical without white space.  Each text is cut
into chunks; a chunk's fingerprint is a polynomial over its bytes, and the
fingerprints of neighbouring chunks combine by shifting one by the length of
the other.  Documents are fingerprinted in parallel, the chunks of each one
after the other.  Equal fingerprints only nominate copies: every nominated
text is then compared with the one that stays, chunk by chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import map_batches, saved
from .words import SEPARATORS, text_buffers

CHUNK = 1 << 20
#: Two primes under 2**31: a byte times a power fits 2**39, so a chunk's sum fits 64 bits.
PRIMES = (2147483647, 2147483629)
_BASES = (1_000_003, 998_244_353)
_WHITE = r"[\x20\x09-\x0D]+"


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    """base**(n-1), ..., base, 1 modulo the prime, by doubling."""
    out = np.ones(1, dtype=np.uint64)
    while len(out) < n:
        out = np.concatenate([out * np.uint64(pow(base, len(out), prime)) % np.uint64(prime), out])
    return out[len(out) - n :]


class Fingerprints:
    """Polynomial fingerprints modulo the given primes, for chunks and their joins."""

    def __init__(self, primes: tuple[int, ...] = PRIMES, chunk: int = CHUNK):
        self.primes, self.chunk = primes, chunk
        self.powers = [_powers(b, p, chunk) for b, p in zip(_BASES, primes)]

    def of_chunk(self, data: np.ndarray) -> tuple[int, ...]:
        """Fingerprint of at most ``chunk`` bytes."""
        v = data.astype(np.uint64) + np.uint64(1)
        return tuple(int(np.dot(v, w[self.chunk - len(v) :])) % p for w, p in zip(self.powers, self.primes))

    def join(self, left: tuple[int, ...], right: tuple[int, ...], right_size: int) -> tuple[int, ...]:
        """Fingerprint of two neighbouring pieces: the left one shifted by the right one's length."""
        return tuple((a * pow(b, right_size, p) + c) % p for a, c, b, p in zip(left, right, _BASES, self.primes))

    def of(self, data: bytes) -> tuple[int, ...]:
        """Fingerprint of a whole text, chunk by chunk."""
        v, out = np.frombuffer(data, dtype=np.uint8), (0,) * len(self.primes)
        for i in range(0, len(v), self.chunk):
            part = v[i : i + self.chunk]
            out = self.join(out, self.of_chunk(part), len(part))
        return out


def _fingerprint_batches(primes: tuple[int, ...], chunk: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        f = Fingerprints(primes, chunk)
        for b in batches:
            data, at = text_buffers(b.column(1))
            texts = [data[s:e].tobytes().translate(None, SEPARATORS) for s, e in zip(at[:-1], at[1:])]
            marks = [f.of(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    b.column(0),
                    pc.fill_null(pc.utf8_length(b.column(1)), 0).cast(pa.int64()),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([m[0] << 31 | m[-1] for m in marks], pa.int64()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                ],
                ["doc_id", "n_code_points", "n_bytes", "fingerprint", "text_sha256"],
            )

    return run


def fingerprint_documents(docs: DataFrame, primes: tuple[int, ...] = PRIMES, chunk: int = CHUNK) -> DataFrame:
    """doc_id, n_code_points, n_bytes (without white space), fingerprint and text_sha256 of each document."""
    return map_batches(
        docs.select("doc_id", F.col("text").cast("string").alias("text")),
        _fingerprint_batches(primes, chunk),
        "doc_id long, n_code_points long, n_bytes long, fingerprint long, text_sha256 string",
    )


def _chunks(df: DataFrame, key: str, text: str, chunk: int) -> DataFrame:
    """One row per chunk of a text without white space; an empty text has one empty chunk."""
    bare = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), _WHITE, "")
    pieces = F.transform(
        F.sequence(F.lit(0), F.floor(F.length("_bare") / chunk).cast("int")),
        lambda i: F.struct(i.alias("no"), F.substring(F.col("_bare"), i * chunk + 1, F.lit(chunk)).alias("piece")),
    )
    return df.withColumn("_bare", bare).select(key, *[c for c in df.columns if c not in (key, text)], F.inline(pieces))


def _differing(docs: DataFrame, groups: DataFrame, chunk: int) -> DataFrame:
    """doc_ids whose text differs from the text that their fingerprint nominated them to copy."""
    copies = groups.where("doc_id <> keep_id").select("doc_id", "keep_id")
    texts = docs.select("doc_id", "text")
    theirs = _chunks(copies.join(texts, "doc_id"), "doc_id", "text", chunk)
    keepers = copies.select(F.col("keep_id").alias("doc_id")).distinct()
    ours = _chunks(keepers.join(texts, "doc_id"), "doc_id", "text", chunk)
    ours = ours.select(F.col("doc_id").alias("keep_id"), "no", F.col("piece").alias("kept_piece"))
    return theirs.join(ours, ["keep_id", "no"], "left").where(~F.col("piece").eqNullSafe(F.col("kept_piece"))).select("doc_id").distinct()


def exact_duplicates(docs: DataFrame, primes: tuple[int, ...] = PRIMES, chunk: int = CHUNK) -> DataFrame:
    """Which documents are copies of which, white space aside.

    Returns doc_id, keep_id (the copy that stays: most code points in the
    original text, then least doc_id), group_size, kept and text_sha256 (of the
    text without white space), one row per document.

    A null text counts as empty, and all empty texts are copies of each other.
    doc_id identifies a document and must not be null: rows without it are left
    out.  Rows that repeat a doc_id with equal text are counted in group_size and
    all returned; if a doc_id has several texts, copies of them can stay apart.
    Other columns are ignored; no rows give no rows.

    Only small rows (ids, lengths, fingerprints) are grouped, with partial
    aggregation, so a text that fills a third of the corpus is no bottleneck.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    open_, done, left = saved(fingerprint_documents(docs, primes, chunk)), None, None
    while True:
        # Each round settles at least one text of every group, unless a doc_id has several texts; then their digests decide.
        before, left = left, open_.count()
        key = ["text_sha256"] if left == before else ["fingerprint", "n_bytes"]
        best = open_.groupBy(*key).agg(
            F.min(F.struct((-F.col("n_code_points")).alias("most"), "doc_id")).alias("best"), F.count("*").alias("group_size")
        )
        groups = open_.join(best.where("group_size > 1"), key, "left").select(
            *open_.columns,
            F.coalesce("best.doc_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        )
        odd = saved(_differing(docs, groups if left != before else groups.limit(0), chunk))
        if odd.isEmpty():
            out = groups
        else:  # different texts share a fingerprint: settle those that agree, group the others anew
            agreed = groups.join(odd, "doc_id", "left_anti")
            sizes = agreed.groupBy("keep_id").agg(F.count("*").alias("group_size"))
            out = agreed.drop("group_size").join(sizes, "keep_id")
        out = out.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
        done = out if done is None else done.unionByName(out)
        if odd.isEmpty():
            return done
        open_ = saved(open_.join(odd, "doc_id", "left_semi"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that ``exact_duplicates`` keeps, with all their columns."""
    return docs.join(exact_duplicates(docs).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
