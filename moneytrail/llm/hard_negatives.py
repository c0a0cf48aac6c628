"""Hard negatives for training an embedding: other classes' vectors that score close to a positive.

The vectors are stored in blocks, column by column.  For each anchor a task
reads a block's columns in the order of the anchor's largest components.  The
least and greatest value of every column bound what the unread columns can still
add, so after each few columns most candidates are out, and only the rest is
scored to the end.  A first pass finds each anchor's positives; a second one the
best negatives in the window of scores that each positive opens.

Tasks keep the best few rows per anchor over all the blocks they see, so what is
shuffled grows with the anchors, not with the pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ordering import in_order, running_sums
from .storage import map_batches, stored

BLOCK_ROWS = 8192
#: Anchors that one pass compares: their vectors are broadcast, and every task keeps their best rows.
ANCHORS_PER_PASS = 50_000
ANCHORS_PER_BLOCK = 256
COLUMNS_PER_STEP = 8


def _pack(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Lay blocks of vectors out by column, in the narrowest kind of number; short vectors end in zeros."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            values = part["vector"].flatten().to_numpy()
            matrix = np.zeros((part.num_rows, width), dtype=np.int64)
            matrix[np.arange(width) < part["vector"].value_lengths().to_numpy()[:, None]] = values
            most = max(int(values.max(initial=0)), -int(values.min(initial=0)))
            if width * most**2 >= 1 << 63:
                raise ValueError("vectors are too long for whole-number scores")
            kind = next(k for k in ("<i1", "<i2", "<i4", "<i8") if most <= np.iinfo(k).max)
            cells = [part["vec_id"].to_numpy().tobytes(), part["label"].to_numpy().tobytes(), matrix.T.astype(kind).tobytes(), kind]
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in cells], ["ids", "labels", "columns", "kind"])


def _unpack(cell: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels = np.frombuffer(cell["ids"], np.int64), np.frombuffer(cell["labels"], np.int64)
    return ids, labels, np.frombuffer(cell["columns"], cell["kind"]).reshape(-1, len(ids)).astype(np.int64)


def scan(query: np.ndarray, columns: np.ndarray, lows: np.ndarray, highs: np.ndarray, rows: np.ndarray, still_open: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Rows that stay open to the end, and their scores.

    Reads the columns by descending magnitude of the query.  ``still_open`` is given
    what each row can score at least and at most, and says which rows to go on with.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    order = order[query[order] != 0]
    ends = query[order] * lows[order], query[order] * highs[order]
    least, most = (np.append(np.cumsum(pick(*ends)[::-1])[::-1], 0) for pick in (np.minimum, np.maximum))
    scores = np.zeros(len(rows), dtype=np.int64)
    for at in range(0, len(order) + 1, COLUMNS_PER_STEP):
        keep = still_open(scores + least[at], scores + most[at])
        rows, scores = rows[keep], scores[keep]
        step = order[at : at + COLUMNS_PER_STEP]
        if not len(rows) or not len(step):
            break
        scores = scores + query[step] @ columns[np.ix_(step, rows)]
    return rows, scores


def _reach(least: np.ndarray, n: int) -> int:
    """A score that at least n rows are sure to reach."""
    return np.partition(least, -n)[-n] if len(least) >= n else np.iinfo(np.int64).min


def _best(held: tuple, ids: np.ndarray, scores: np.ndarray, n: int) -> tuple:
    """The first n of what is held and what is new, by descending score and then by id."""
    if held:
        ids, scores = np.concatenate([held[0], ids]), np.concatenate([held[1], scores])
    order = np.lexsort((ids, -scores))[:n]
    return ids[order], scores[order]


def _floor_of(held: tuple | None, n: int) -> int:
    """The score to beat once n rows are held; equal scores may still win by their id."""
    return held[1][-1] if held and len(held[0]) == n else np.iinfo(np.int64).min


def _with_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Every anchor with every block of vectors: the anchor, its vector, and the block with its bounds."""
    for cell in (c for batch in batches for c in batch.to_pylist()):
        ids, labels, columns = _unpack(cell)
        lows, highs = columns.min(axis=1), columns.max(axis=1)
        for anchor in cell["anchors"]:
            query = np.zeros(len(columns), dtype=np.int64)
            query[: len(anchor["vector"])] = anchor["vector"]
            yield anchor, query, ids, labels, (columns, lows, highs)


def _found(best: dict[tuple, tuple], names: list[str]) -> pa.RecordBatch:
    counts = [len(ids) for ids, _ in best.values()]
    keys = np.repeat(np.array(list(best), dtype=np.int64).reshape(len(best), len(names) - 2), counts, axis=0)
    ids, scores = (np.concatenate([np.empty(0, np.int64), *[rows[at] for rows in best.values()]]) for at in (0, 1))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in [*keys.T, ids, scores]], names)


def _positives(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    best: dict[tuple, tuple] = {}
    for anchor, query, ids, labels, block in _with_anchors(batches):
        key = (anchor["vec_id"],)
        floor = _floor_of(best.get(key), n)
        rows = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        rows, scores = scan(query, *block, rows, lambda least, most: most >= max(floor, _reach(least, n)))
        if len(rows):
            best[key] = _best(best.get(key), ids[rows], scores, n)
    yield _found(best, ["anchor_id", "positive_id", "positive_score"])


def _negatives(batches: Iterator[pa.RecordBatch], n: int, percents: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    best: dict[tuple, tuple] = {}
    for anchor, query, ids, labels, block in _with_anchors(batches):
        windows = {}
        for p in anchor["positives"]:
            # The whole scores s with percents[0] * p <= 100 * s <= percents[1] * p.
            low, high = -(-percents[0] * p["score"] // 100), percents[1] * p["score"] // 100
            if low <= high:
                key = anchor["vec_id"], p["id"], p["score"]
                windows[key] = max(low, _floor_of(best.get(key), n)), high

        def still_open(least: np.ndarray, most: np.ndarray) -> np.ndarray:
            keep = np.zeros(len(least), dtype=bool)
            for low, high in windows.values():
                sure = least[(least >= low) & (most <= high)]
                keep |= (most >= max(low, _reach(sure, n))) & (least <= high)
            return keep

        rows, scores = scan(query, *block, np.flatnonzero(labels != anchor["label"]), still_open)
        for key, (low, high) in windows.items():
            fits = (scores >= low) & (scores <= high)
            if fits.any():
                best[key] = _best(best.get(key), ids[rows[fits]], scores[fits], n)
    yield _found(best, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _compare(blocks: DataFrame, anchors: DataFrame, run: Callable, columns: list[str]) -> DataFrame:
    """Run ``run`` over every block of vectors beside every block of anchors, so many anchors a pass."""
    schema = ", ".join(f"{c} long" for c in columns)
    most = anchors.agg(F.max("block")).first()[0]
    per_pass = max(1, ANCHORS_PER_PASS // ANCHORS_PER_BLOCK)
    found = [blocks.sparkSession.createDataFrame([], schema)]
    for at in range(0, -1 if most is None else most + 1, per_pass):
        last = min(most, at + per_pass - 1)
        # No more than ANCHORS_PER_PASS vectors, however many anchors there are.
        some = F.broadcast(anchors.where(F.col("block").between(at, last)))
        both = blocks.withColumn("block", F.explode(F.sequence(F.lit(at), F.lit(last)))).join(some, "block").drop("block")
        found.append(stored(map_batches(both, run, schema), "compared"))
    return reduce(DataFrame.union, found)


def _first(found: DataFrame, of: list[str], row: str, n: int) -> DataFrame:
    """The first n rows of each key by descending score, then id; every task has sent n at most."""
    order = Window.partitionBy(*of).orderBy(F.desc(f"{row}_score"), f"{row}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def usable_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and vector, each component x as floor(scale * x).

    Leaves out rows with a null id, label or vector and those with a component that is
    null or not finite.  Of rows that share a vec_id, the least by label and vector stays.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))
    # Only ids are shuffled to find the repeated ones.
    repeated = stored(rows.groupBy("vec_id").count().where("count > 1").select("vec_id"), "repeated")
    if repeated.isEmpty():
        return rows
    least = rows.join(repeated, "vec_id", "left_semi").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("least"))
    return rows.join(repeated, "vec_id", "left_anti").union(least.select("vec_id", "least.label", "least.vector"))


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10, percents: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """For each anchor and positive, the hardest negatives: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, label and embedding; `usable_vectors` says which rows take
    part.  A score is the inner product with the anchor in whole numbers; higher scores
    come first, then smaller ids.  Positives are the first rows of the anchor's label,
    itself excluded.  Negatives are the first rows of other labels whose score lies
    between the two percentages of the positive's score.  Anchors are the rows where
    ``is_anchor``, a condition on vec_id and label, holds.  Missing components count as
    0.  Other columns are ignored; without vectors or anchors the result is empty.
    """
    rows = stored(usable_vectors(vectors, scale), "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    packed = "ids binary, labels binary, columns binary, kind string"
    blocks = stored(map_batches(rows, partial(_pack, width=max(1, width)), packed), "blocks")
    anchors = in_order(rows.where(is_anchor).withColumn("all", F.lit(0)), ["all", "vec_id"])
    anchors = running_sums(anchors, "all", {"n": F.lit(1).cast("long")}).withColumn("block", F.floor((F.col("n") - 1) / ANCHORS_PER_BLOCK))
    anchors = stored(anchors.select("block", "vec_id", "label", "vector"), "anchors")

    of = lambda df, *columns: df.groupBy("block").agg(F.collect_list(F.struct("vec_id", "label", "vector", *columns)).alias("anchors"))
    near = _compare(blocks, of(anchors), partial(_positives, n=n_positives), ["anchor_id", "positive_id", "positive_score"])
    near = _first(near, ["anchor_id"], "positive", n_positives).groupBy(F.col("anchor_id").alias("vec_id"))
    positives = near.agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    anchors = stored(of(anchors.join(positives, "vec_id"), "positives"), "anchors")
    columns = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = _compare(blocks, anchors, partial(_negatives, n=n_negatives, percents=percents), columns)
    return _first(found, ["anchor_id", "positive_id"], "negative", n_negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
