"""Byte-pair encoding and decoding of whole documents.

A piece of text starts as one symbol per byte in a doubly linked list.  A
priority queue holds the neighbouring pairs that can merge, best rank first and
then leftmost; an entry whose pair has changed meanwhile is skipped.  Decoding
joins the vocabulary's byte strings.

Text is cut at every single space that stands before a word, and at single line
ends between words; no token reaches across such a cut.  What lies between two
cuts, and each piece in it, is encoded once and remembered by each Python worker,
up to a fixed number of entries.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import map_batches
from .words import slices

#: Most strings whose encodings a store keeps at a time.  Only the store of words between spaces grows that large.
REMEMBERED = 800_000
#: Text that is encoded at a time, in bytes; a longer text is encoded alone.
BATCH_BYTES = 2 << 20
VOCABULARY_FILE = "byte_bpe_50k.json"
#: How byte-level vocabularies split a text into pieces before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SPACE = "\t-\r \x85\xa0  -     　"
_CUT = re.compile(f" (?=[^{_SPACE}])")
_LINE_CUT = re.compile(f"(?<=[^{_SPACE}])\n(?=[^{_SPACE}])")
_NO_CUT = re.compile(f" (?:[{_SPACE}]|$)")


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class Remembered(dict):
    """Encodings (little-endian 32-bit ids) of strings, each made on first use; long strings aren't kept."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if len(text) <= 100:
            if len(self) >= REMEMBERED:
                for old in list(islice(self, REMEMBERED // 4)):
                    del self[old]
            self[text] = ids
        return ids


class Stretches:
    """Encodes whole texts, given an encoder for single pieces and the ids of special tokens."""

    def __init__(self, encode_piece: Callable[[str], Iterable[int]], special: dict[str, int]):
        pieces = Remembered(lambda piece: array("I", encode_piece(piece)).tobytes())

        def cut(text: str) -> bytes:
            found = PIECES.findall(text)
            # A single piece is remembered by the caller's store.
            return pieces.encode(text) if len(found) == 1 else b"".join(map(pieces.__getitem__, found))

        def words(before: str) -> Remembered:
            """A store of words that stand after ``before``."""

            def encode_word(text: str) -> bytes:
                # Most words are letters, perhaps with one mark at the end; they need no search for pieces.
                if text.isalpha():
                    return pieces.encode(before + text)
                if text[-1:] < "\x80" and text[:-1].isalpha():
                    return known[text[:-1]] + pieces[text[-1]]
                return cut(before + text)

            known = Remembered(encode_word)
            return known

        self.pieces, self.first, self.later, self.line_end = pieces, words(""), words(" "), pieces["\n"]
        self.special = {t: array("I", [i]).tobytes() for t, i in special.items()}
        self.find_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        lines = text.split("\n")
        if not all(line and line == line.strip() for line in lines):
            lines = _LINE_CUT.split(text)
        return self.line_end.join(map(self._line, lines))

    def _line(self, text: str) -> bytes:
        first, *later = _CUT.split(text) if _NO_CUT.search(text) else text.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))

    def __call__(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit integers."""
        if any(t in text for t in self.special):
            return b"".join(self.special.get(x) or self._plain(x) for x in self.find_special.split(text))
        return self._plain(text)


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """A byte-level vocabulary with its merges, read from a tokenizer's JSON text."""

    def __init__(self, description: str):
        d, alphabet = json.loads(description), _byte_alphabet()
        ids = d["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in d["added_tokens"]}
        self.strings = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            self.strings[i] = bytes(alphabet[c] for c in token)
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self.of_byte = [0] * 256
        for c, b in alphabet.items():
            self.of_byte[b] = ids[c]
        #: For each left token, the rank of its merge with each right token; for each rank, the merged token.
        self.ranks, self.merged = [{} for _ in self.strings], []
        for r, pair in enumerate(d["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[a]][ids[b]] = r
            self.merged.append(ids[a + b])

    def encode_piece(self, text: str) -> list[int]:
        """Token ids of one piece."""
        symbols, ranks, merged = [self.of_byte[b] for b in text.encode()], self.ranks, self.merged
        n, shift, push = len(symbols), max(14, len(symbols).bit_length()), heapq.heappush
        queue = [r << shift | i for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (r := ranks[a].get(b)) is not None]
        heapq.heapify(queue)
        after, before, mask = list(range(1, n + 1)), list(range(-1, n - 1)), (1 << shift) - 1
        while queue:
            best = heapq.heappop(queue)
            i, r = best & mask, best >> shift
            j, left = after[i], symbols[i]
            if j == n or left < 0 or ranks[left].get(symbols[j]) != r:
                continue  # stale: one of the two has merged with another since
            new = symbols[i] = merged[r]
            symbols[j] = -1
            k, h = after[j], before[i]
            after[i] = k
            if k < n:
                before[k] = i
                if (r := ranks[new].get(symbols[k])) is not None:
                    push(queue, r << shift | i)
            if h >= 0 and (r := ranks[symbols[h]].get(new)) is not None:
                push(queue, r << shift | h)
        return [s for s in symbols if s >= 0]

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of token ids given as little-endian 32-bit integers."""
        joined = b"".join(map(self.strings.__getitem__, array("I", ids)))
        return joined.decode("utf-8", "replace").encode()


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> tuple[BytePairs, Stretches]:
    """A vocabulary and its encoder, kept by each Python worker from task to task."""
    with open(path, encoding="utf-8") as f:
        pairs = BytePairs(f.read())
    return pairs, Stretches(pairs.encode_piece, pairs.special)


def encode_documents(docs: DataFrame, vocabulary: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """doc_id, ids (binary: little-endian unsigned 32-bit integers) and decoded (text) of each document, and the columns to keep.

    ``vocabulary`` is the path of a byte-level tokenizer file that every worker
    can read.  A null text counts as empty and has no ids.  Strings of special
    tokens in a text become those tokens.  Every input row gives one row, repeated
    rows and null doc_ids included; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, encode = byte_pairs(vocabulary)
        for b in (part for batch in batches for part in slices(batch, "text", BATCH_BYTES)):
            ids = [encode(t or "") for t in b.column(1).to_pylist()]
            decoded = pa.array([pairs.decode(i) for i in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(ids, pa.binary()), decoded, *b.columns[2:]], ["doc_id", "ids", "decoded", *keep])

    encoded = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *keep)
    kept = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return map_batches(encoded, run, f"doc_id long, ids binary, decoded binary{kept}").withColumn("decoded", F.col("decoded").cast("string"))


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text for each document.

    Digests are taken where the ids are made, so token lists never leave the
    Python worker.  Nulls and repeated rows are treated as in ``encode_documents``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, encode = byte_pairs(vocabulary)
        for b in (part for batch in batches for part in slices(batch, "text", BATCH_BYTES)):
            rows = []
            for t in b.column(1).to_pylist():
                ids = encode(t or "")
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(pairs.decode(ids)).hexdigest()))
            n, a, c = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(c, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(texts, run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
