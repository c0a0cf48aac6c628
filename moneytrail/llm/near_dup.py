"""Near-duplicate documents: an exact Jaccard join on word shingles through parity sketches.

Every shingle of a document flips one bit of a long sketch, so two sketches
differ in at most as many bits as the shingle sets differ in elements.  Sets of
similarity 3/4 or more differ in a seventh of their joint size at most.  The
sketch is cut into a few more bands than that, so at least one band that holds a
shingle is equal in both (pigeonhole).  A band is kept as the XOR of its
shingles' hashes.  Sketch length and bands depend on the size of the larger set,
in size bands that double; a document that could meet a larger one from the next
band makes a sketch for that one too.  Candidates with an equal band are first
compared by a short sketch, whose Hamming distance rules out most
of those that merely share a passage, and then verified on their full sets.

Bands that very many documents share are treated apart.  Of each document only
as many of the rarest of them matter as the pigeonhole needs.  Their groups are
compared with one pivot after another, leaving out what is already connected,
so a large group of near copies costs one comparison per copy, not per pair.
Documents that merely share a common passage stay unconnected.  They meet again
only on their rarest shingles, of which similar sets must share one so early
that the rest can still make them similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import components, merged
from .storage import map_batches, small, stored
from .words import mix, runs, slices, whole_buckets, window_hashes, word_hashes

SHINGLE = 5
#: Largest set that uses single shingles for bands; above, size bands end at its doublings.
SMALL = 32
#: Groups up to this size are compared pair by pair.
SMALL_GROUP = 12
#: Rounds in which a large group is compared with one pivot, before its open documents are joined on their rarest shingles.
PIVOT_ROUNDS = 2
#: Least number of bits, and bits per shingle, of the sketch that candidates are compared by before their full sets.
SKETCH_BITS, BITS_PER_SHINGLE = 256, 2
BATCH_BYTES = 1 << 19
#: Band keys that are packed at a time: enough for rows of many keys however many buckets there are, and the most, some 20 MB.
KEYS_PER_BUCKET, MOST_KEYS = 512, 1 << 21
_HASH_BITS = 50
_KEY = np.dtype([("doc", "<u2"), ("low", "<u4"), ("high", "<u2")])


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes (50 bits, ascending) of each text, one after the other, and their number per text.

    At most 16,384 texts.  Fewer than five words count as one shingle, no words as none.
    """
    words, at = word_hashes(texts, lower=True)
    n_words = np.diff(at)
    n = np.maximum(n_words - SHINGLE + 1, 0)
    doc = [np.repeat(np.arange(len(n)), n)]
    hashes = [window_hashes(words, SHINGLE)[np.repeat(at[:-1], n) + runs(n)]]
    for short in range(1, SHINGLE):
        if len(which := np.flatnonzero(n_words == short)):
            doc.append(which)
            hashes.append(window_hashes(words, short)[at[:-1][which]])
    shift = np.uint64(64 - _HASH_BITS)
    elements = np.sort(np.concatenate(doc).astype(np.uint64) << np.uint64(_HASH_BITS) | np.concatenate(hashes) >> shift)
    elements = elements[np.r_[True, elements[1:] != elements[:-1]]] if len(elements) else elements
    sizes = np.bincount((elements >> np.uint64(_HASH_BITS)).astype(np.int64), minlength=len(n))
    return elements & np.uint64((1 << _HASH_BITS) - 1), sizes


def _band_keys(hashes: np.ndarray, doc: np.ndarray, sizes: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all non-empty bands with their documents, and how many more keys than needed each document has.

    ``level`` numbers each document's size band; -1 leaves it out.
    """
    top = SMALL << np.maximum(level, 0)
    differ = (sizes + np.minimum(top, sizes * 4 // 3)) // 7  # most elements in which a partner differs
    spare = np.zeros(len(sizes), dtype=np.int64)
    seed = mix(level.astype(np.uint64) + np.uint64(77))
    small = (level == 0)[doc]
    rank = runs(sizes)
    first = small & (rank <= differ[doc])  # the least hashes: sets that differ in d elements share one of the d + 1 least
    keys, owners = [mix(hashes[first] ^ seed[doc[first]])], [doc[first]]
    bands = np.where(level > 0, top * 8 // 25 + 3, 0)
    base = np.cumsum(bands) - bands
    use = (level > 0)[doc]
    d, h = doc[use], hashes[use]
    band = base[d] + (((h >> np.uint64(20)) * bands[d].astype(np.uint64)) >> np.uint64(30)).astype(np.int64)
    parity = np.zeros(int(bands.sum()), dtype=np.uint64)
    np.bitwise_xor.at(parity, band, mix(h))
    filled = np.zeros(len(parity), dtype=bool)
    filled[band] = True
    owner = np.repeat(np.arange(len(sizes)), bands)
    n_filled = np.bincount(owner[filled], minlength=len(sizes))
    scant = (level > 0) & (n_filled <= differ)  # a partner may agree in empty bands only, so these count too
    filled |= scant[owner]
    keys.append(mix(parity[filled] ^ mix(runs(bands)[filled].astype(np.uint64) + seed[owner[filled]])))
    owners.append(owner[filled])
    made = np.bincount(np.concatenate(owners), minlength=len(sizes))
    spare = np.where(level >= 0, made - differ - 1, 0)
    return np.concatenate(keys), np.concatenate(owners), spare


_SKETCHED = "bucket int, part long, later int, packed binary, ref long, doc_id long, n int, same long, spare0 int, spare1 int"


def _sketch(n_buckets: int):
    """Documents to one row each (ref, size, fingerprint of the set) and packed band keys.

    Keys are held until there are many for each bucket, so that the number of
    rows grows with the documents and not also with the number of buckets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_docs, n_keys = [], 0, 0
        for b in (part for batch in batches for part in slices(batch, "text", BATCH_BYTES)):
            if held and (n_docs + len(b) > 1 << 16 or n_keys >= min(MOST_KEYS, KEYS_PER_BUCKET * n_buckets)):
                yield from _packed(held, n_buckets)
                held, n_docs, n_keys = [], 0, 0
            rows, keys = _banded(b, n_docs)
            held.append((rows, keys))
            n_docs, n_keys = n_docs + len(b), n_keys + sum(len(k) for k, _ in keys)
        if held:
            yield from _packed(held, n_buckets)

    return run


def _banded(b: pa.RecordBatch, first: int) -> tuple[tuple[np.ndarray, ...], list[tuple[np.ndarray, np.ndarray]]]:
    """Id, size, fingerprint and spare keys of each document, and for both size bands the keys with their documents' numbers from ``first`` on."""
    hashes, sizes = shingle_sets(b.column("text"))
    ids = b.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    same = np.zeros(len(sizes), dtype=np.uint64)
    np.bitwise_xor.at(same, doc, mix(hashes + np.uint64(5)))
    same = mix(same + sizes.astype(np.uint64))
    lead = np.zeros(len(sizes), dtype=bool)  # of equal sets in a batch, one takes part
    lead[np.unique(same, return_index=True)[1]] = True
    lead &= sizes > 0
    level = lambda n: np.maximum(0, np.ceil(np.log2(np.maximum(n, 1) / SMALL))).astype(np.int64)
    own, up = level(sizes), level(sizes * 4 // 3)
    spares, found = [], []
    for lv in (np.where(lead, own, -1), np.where(lead & (up != own), up, -1)):
        keys, owner, spare = _band_keys(hashes, doc, sizes, lv)
        spares.append(spare)
        found.append((keys, (owner + first).astype(np.uint16)))
    return (ids, sizes, same, *spares), found


def _packed(held: list, n_buckets: int) -> Iterator[pa.RecordBatch]:
    ids, sizes, same, *spares = (np.concatenate(column) for column in zip(*(rows for rows, _ in held)))
    part = int(mix(np.array([np.bitwise_xor.reduce(mix(ids.astype(np.uint64) + np.arange(len(ids), dtype=np.uint64)))]))[0] >> np.uint64(17))
    for later in (0, 1):
        keys, owner = (np.concatenate(column) for column in zip(*(bands[later] for _, bands in held)))
        bucket = ((keys & np.uint64(0xFFFF_FFFF)) % np.uint64(n_buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        packed = np.empty(len(keys), dtype=_KEY)
        packed["doc"], packed["low"], packed["high"] = owner[order], keys[order] >> np.uint64(32), keys[order] >> np.uint64(16) & np.uint64(0xFFFF)
        found, cut = np.unique(bucket[order], return_index=True)
        ends = np.r_[cut[1:], len(keys)]
        data = [packed[s:e].tobytes() for s, e in zip(cut, ends)]
        columns = [pa.array(found), pa.array(np.full(len(found), part)), pa.array(np.full(len(found), later, np.int32)), pa.array(data, pa.binary())]
        yield _batch(columns + [pa.nulls(len(found), t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32())])
    spread = pa.array((same % np.uint64(n_buckets)).astype(np.int32))
    row = [pa.array((part << 16) + np.arange(len(ids))), pa.array(ids), pa.array(sizes.astype(np.int32)), pa.array(same.view(np.int64))]
    yield _batch([spread] + [pa.nulls(len(ids), t) for t in (pa.int64(), pa.int32(), pa.binary())] + row + [pa.array(spare, pa.int32()) for spare in spares])


def _batch(columns: list[pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _SKETCHED.split(", ")])


_FOUND = "a long, b long, key long, later int, members int, doc_id long, n int, same long, spare0 int, spare1 int"


def _match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs from small groups with an equal band, members of large groups, and the documents' own rows.

    Buckets arrive one after the other, and only some are held at a time.
    """
    for part in whole_buckets(batches, "packed", BATCH_BYTES):
        yield from _match_in(part)


def _match_in(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _FOUND.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32()}
    kinds = [types[c.split()[1]] for c in _FOUND.split(", ")]

    def rows(n_rows: int, **given) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(given[c], t) if c in given else pa.nulls(n_rows, t) for c, t in zip(names, kinds)], names)

    keys, refs, laters = [], [], []
    for b in batches:
        own = b.filter(b.column("packed").is_null())
        yield rows(len(own), a=own["ref"], doc_id=own["doc_id"], n=own["n"], same=own["same"], spare0=own["spare0"], spare1=own["spare1"])
        b = b.filter(b.column("packed").is_valid())
        for part, later, packed, bucket in zip(b["part"].to_pylist(), b["later"].to_pylist(), b["packed"], b["bucket"].to_pylist()):
            k = np.frombuffer(packed.as_buffer(), dtype=_KEY)
            keys.append((k["low"].astype(np.uint64) << np.uint64(16) | k["high"]) ^ mix(np.array([bucket], np.uint64)))
            refs.append((part << 16) + k["doc"].astype(np.int64))
            laters.append(np.full(len(k), later, np.int8))
    if not keys:
        return
    key, ref, later = np.concatenate(keys), np.concatenate(refs), np.concatenate(laters)
    del keys, refs, laters
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    size = np.diff(np.r_[first, len(key)])
    shared = np.repeat(size, size)
    keep = shared > 1
    key, order, shared = key[keep], order[keep], shared[keep]
    ref, later = ref[order], later[order]
    large = shared > SMALL_GROUP
    yield rows(int(large.sum()), a=ref[large], key=key[large].view(np.int64), later=later[large], members=shared[large])
    key, ref = key[~large], ref[~large]
    pairs = []
    for apart in range(1, SMALL_GROUP):
        i = np.flatnonzero(key[apart:] == key[:-apart])
        x, y = ref[i], ref[i + apart]
        pairs.append(np.stack([np.minimum(x, y), np.maximum(x, y)], axis=1))
    pairs = np.concatenate(pairs)
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    pairs = pairs[np.r_[True, (pairs[1:] != pairs[:-1]).any(axis=1)]] if len(pairs) else pairs
    yield rows(len(pairs), a=pairs[:, 0], b=pairs[:, 1])


def _parity_sketch(hashes: np.ndarray) -> bytes:
    """A bit per hash remainder, set if an odd number of hashes has it.  Its length is a power of two that fits the set's size."""
    bits = max(SKETCH_BITS, 1 << (BITS_PER_SHINGLE * len(hashes) - 1).bit_length()) if len(hashes) else SKETCH_BITS
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in (part for batch in batches for part in slices(batch, "text", BATCH_BYTES)):
        hashes, sizes = shingle_sets(b.column("text"))
        sets = np.split(hashes, np.cumsum(sizes)[:-1])
        sketches = [_parity_sketch(x) for x in sets]
        columns = [b.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary()), pa.array([x.tobytes() for x in sets], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "sketch", "shingles"])


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches differ in a seventh of their joint size at most; the sets differ in at least as many elements."""
    for b in batches:
        good = []
        for x, y, n in zip(b.column("one"), b.column("other"), b.column("n").to_pylist()):
            x, y = sorted((np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y)), key=len)
            y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)  # folded, a sketch is that of half the length
            good.append(7 * int(np.bitwise_count(x ^ y).sum()) <= n)
        yield b.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        good = []
        for x, y in zip(b.column("one"), b.column("other")):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            common = len(np.intersect1d(x, y, assume_unique=True))
            good.append(100 * common >= 75 * (len(x) + len(y) - common))
        yield b.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with a column of both documents' sets as one and other, and their joint size n."""
    few = small(pairs)
    one = sets.join(few, F.col("doc_id") == F.col("a")).select("a", "b", F.col(column).alias("one"), F.col("n").alias("n_a"))
    other = sets.join(few, F.col("doc_id") == F.col("b")).select("a", "b", F.col(column).alias("other"), F.col("n").alias("n_b"))
    return one.join(other, ["a", "b"]).select("a", "b", "one", "other", (F.col("n_a") + F.col("n_b")).alias("n"))


def _plausible(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) without those whose sketches show that they can't be similar."""
    return stored(map_batches(_with_both(pairs, sets, "sketch"), _close, "a long, b long"), "candidates")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose shingle sets are similar enough."""
    return map_batches(_with_both(pairs, sets, "shingles"), _similar, "a long, b long")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shingle of each set."""
    for b in (part for batch in batches for part in slices(batch, "shingles", BATCH_BYTES)):
        sizes = b.column("n").to_numpy()
        shingles = np.frombuffer(b"".join(b.column("shingles").to_pylist()), np.int64)
        columns = [pa.array(np.repeat(b.column("doc_id").to_numpy(), sizes)), pa.array(np.repeat(sizes, sizes)), pa.array(shingles)]
        yield pa.RecordBatch.from_arrays(columns, ["node", "n", "shingle"])


def _meeting_early(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of the given nodes (node, component) in different components that share a shingle early enough.

    All sets are put in the same order, rarest shingles first.  Sets of n and m
    elements are similar if they share 3/7 of n + m.  None of these comes before
    the first one shared, so that one stands at most at a seventh of the smaller
    set and a quarter of the larger.  A passage that many documents share stands
    late in each of them, unless it is most of the text.
    """
    rows = stored(map_batches(sets.join(small(nodes), F.col("doc_id") == F.col("node"), "left_semi"), _unpacked, "node long, n long, shingle long"), "shingles")
    held = rows.groupBy("shingle").agg(F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("who")).where("holders > 1")
    # Of shingles with the same holders, the first in order stands for all.
    held = stored(held, "holders")
    lead = held.groupBy("holders", "who").agg(F.min("shingle").alias("shingle")).select("shingle", F.lit(True).alias("leads"))
    order, whole = Window.partitionBy("node").orderBy("holders", "shingle"), Window.partitionBy("node")
    placed = rows.join(held.join(lead, "shingle", "left").select("shingle", "holders", "leads"), "shingle")
    placed = placed.withColumn("at", F.col("n") - F.count("*").over(whole) + F.row_number().over(order) - 1)  # unshared ones come first
    placed = stored(placed.where("leads and 4 * at <= n").join(nodes, "node").select("shingle", "node", "component", "n", "at"), "early")
    other = placed.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("node", "component", "n", "at")])
    pairs = placed.where("7 * at <= n").join(other, "shingle").where(
        "component <> component_b and (n < n_b or n = n_b and node < node_b) and 7 * least(n - at, n_b - at_b) >= 3 * (n + n_b)"
    )
    return pairs.select(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 3/4 or more of their distinct 5-word shingles.

    Returns doc_id, n_shingles and component_id (the least doc_id that links
    reach), one row per document.  A-Z count as a-z.  Texts of one to four words
    have one shingle; null texts and texts without words have none and link with
    nothing.  doc_id identifies a document: rows without it are left out, repeated
    rows are each returned.  Other columns are ignored; no rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    n_buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stored(map_batches(map_batches(texts, _sketch(n_buckets), _SKETCHED).repartition("bucket").sortWithinPartitions("bucket"), _match, _FOUND), "bands")

    rows = found.where("doc_id is not null").select(F.col("a").alias("ref"), "doc_id", "n", "same", "spare0", "spare1")
    # Documents with equal sets are one class, which its least doc_id stands for.
    least = rows.where("n > 0").groupBy("same").agg(F.min("doc_id").alias("head"))
    classes = stored(rows.where("n > 0").join(least, "same").select("ref", "doc_id", "head", "spare0", "spare1"), "classes")
    of = lambda side: classes.select(F.col("ref").alias(side), F.col("head").alias(f"head_{side}"))
    pairs = found.where("b is not null").select("a", "b").join(of("a"), "a").join(of("b"), "b")
    pairs = pairs.select(F.least("head_a", "head_b").alias("a"), F.greatest("head_a", "head_b").alias("b")).where("a <> b").distinct()

    # Of bands in large groups, a document needs the rarest, and only as many as its bands in small groups leave open.
    by_rarity = Window.partitionBy("a", "later").orderBy("members", "key")
    crowd = found.where("key is not null").select("a", "later", "key", "members").withColumns({"nth": F.row_number().over(by_rarity), "in_crowds": F.count("*").over(Window.partitionBy("a", "later"))})
    crowd = crowd.join(classes.withColumnRenamed("ref", "a"), "a")
    crowd = crowd.where(F.col("nth") <= F.col("in_crowds") - F.when(F.col("later") == 0, F.col("spare0")).otherwise(F.col("spare1")))
    pairs, crowd = stored(pairs, "pairs"), stored(crowd.select("key", F.col("head").alias("node")).distinct(), "crowds")

    wanted = pairs.select("a").union(pairs.select("b")).union(crowd.select("node")).distinct().withColumnRenamed("a", "doc_id")
    sets = map_batches(texts.join(small(stored(wanted, "wanted")), "doc_id", "left_semi"), _sets, "doc_id long, n long, sketch binary, shingles binary")
    sets = stored(sets, "sets")
    pairs = _plausible(pairs, sets)
    # Each document is first compared with one partner; most other pairs then lie within a component and need no comparison.
    tried = pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b")
    joined = stored(components(_verified(stored(tried, "tried"), sets)), "joined")
    place = lambda side: joined.select(F.col("node").alias(side), F.col("component").alias(f"at_{side}"))
    apart = pairs.join(tried, ["a", "b"], "left_anti").join(place("a"), "a", "left").join(place("b"), "b", "left")
    apart = apart.where(F.coalesce("at_a", "a") != F.coalesce("at_b", "b")).select("a", "b")
    joined = merged(joined, _verified(stored(apart, "apart"), sets))
    for turn in range(PIVOT_ROUNDS + 1):
        placed = crowd.join(joined, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
        groups = placed.groupBy("key").agg(F.min("component").alias("from"), F.max("component").alias("to"), F.min(F.struct("node", "component")).alias("pivot"))
        placed = stored(placed.join(groups.where("from <> to").select("key", "pivot"), "key"), "crowds")  # groups that aren't one component yet
        if placed.isEmpty():
            break
        if turn < PIVOT_ROUNDS:
            more = placed.where("component <> pivot.component").select(F.col("pivot.node").alias("a"), F.col("node").alias("b"))
        else:
            more = _meeting_early(stored(placed.select("node", "component").distinct(), "open"), sets)
        joined = merged(joined, _verified(_plausible(stored(more.distinct(), "more"), sets), sets))
        crowd = placed.where("node <> pivot.node").select("key", "node")
    heads = classes.select("doc_id", "head").distinct().join(joined.withColumnRenamed("node", "head"), "head", "left")
    heads = heads.select("doc_id", F.coalesce("component", "head").alias("component_id"))
    return rows.join(heads, "doc_id", "left").select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those that are linked to one of smaller doc_id, with all their columns."""
    return docs.join(near_duplicates(docs).where("component_id <> doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
