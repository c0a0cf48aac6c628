"""Conversations from messages that quote what they answer.

Lines that start with ``>`` are quoted, once for each mark.  What a message
quotes one level deep is what the answered message said.  Both are cut into
passages, normalised and hashed, alone and together with the deeper quote that
they answer; the latest earlier message with the same hash is the original, and
following the answers up to their first message gives conversations.  A phrase
that everybody uses is thus told apart by what it answered, and makes one link
for each time it is quoted.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import map_batches, stored

_MARKS = re.compile(r"^(?:[ \t]*>)+ ?")


def quote_levels(text: str) -> list[tuple[int, str]]:
    """Each line's quote level and its text without the marks."""
    lines = []
    for line in text.split("\n"):
        m = _MARKS.match(line)
        lines.append((m[0].count(">") if m else 0, line[m.end() :] if m else line))
    return lines


def passages(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Normalised runs of lines at one level, each with its level; empty lines and other levels separate them."""
    runs = groupby(lines, lambda line: (line[0], bool(line[1].strip())))
    return [(level, " ".join(" ".join(text for _, text in run).lower().split())) for (level, filled), run in runs if filled]


def _mark(kind: str, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8, person=kind.encode()).digest(), "little", signed=True)


def message_marks(found: list[tuple[int, str]], level: int) -> list[dict[str, int]]:
    """Hashes that identify the message at a level of quotes; those of higher rank say more about it."""
    said = [p for at, p in found if at == level]
    if not said:
        return []
    answered = next((p for at, p in found if at == level + 1), None)
    depth = max(at for at, _ in found) - level
    marks = []
    for at, p in found:
        if at == level + 1:
            answered = p
        elif at == level:
            marks.append({"mark": _mark("part", p), "rank": 0, "size": len(p)})
            if answered is not None:
                marks.append({"mark": _mark("answer", f"{answered}\n{p}"), "rank": 2, "size": len(p)})
    # All passages together: alone, with what they answer, and with all quotes.
    for rank, deep in ((1, 0), (3, 1), (4, depth)):
        if (rank == 1 and len(said) > 1) or (rank == 3 and depth >= 1) or (rank == 4 and depth >= 2):
            text = "\n".join(f"{'>' * (at - level)}{p}" for at, p in found if level <= at <= level + deep)
            marks.append({"mark": _mark(f"whole{rank}", text), "rank": rank, "size": 1})
    return marks


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        own, said, quoted = [], [], []
        for text in b.column(1).to_pylist():
            lines = quote_levels(text or "")
            own.append("\n".join(x for level, x in lines if level == 0).strip())
            found = passages(lines)
            said.append([m["mark"] for m in message_marks(found, 0)])
            quoted.append(message_marks(found, 1))
        marks = pa.list_(pa.struct([("mark", pa.int64()), ("rank", pa.int32()), ("size", pa.int64())]))
        columns = [b.column(0), pa.array(own, pa.string()), pa.array(said, pa.list_(pa.int64())), pa.array(quoted, marks)]
        yield pa.RecordBatch.from_arrays(columns, ["message_id", "text", "said", "quoted"])


def _originals(parsed: DataFrame) -> DataFrame:
    """For each quoted mark, the latest earlier message that said it: message_id, rank, size, reply_to.

    Messages are cut into spans of ids, so that a mark with very many messages is
    ordered span by span; what earlier spans said last is carried over.
    """
    spans = parsed.select("message_id", "said", "quoted").repartitionByRange("message_id").withColumn("span", F.spark_partition_id())
    spans = stored(spans, "spans")
    said = spans.select("span", "message_id", F.explode("said").alias("mark")).withColumn("said_by", F.col("message_id"))
    events = said.unionByName(spans.select("span", "message_id", F.inline("quoted")), allowMissingColumns=True)
    in_span = Window.partitionBy("mark", "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("mark").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)  # one row per span
    carried = events.groupBy("mark", "span").agg(F.max("said_by").alias("last")).withColumn("carried", F.max("last").over(earlier))
    quoted = events.withColumn("near", F.max("said_by").over(in_span)).where("rank is not null")
    found = quoted.join(carried.where("carried is not null").select("mark", "span", "carried"), ["mark", "span"], "left")
    return found.select("message_id", "rank", "size", F.coalesce("near", "carried").alias("reply_to")).where("reply_to is not null")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Order messages (message_id, text) into conversations by what they quote.

    message_ids rise with time and identify messages.  Returns conversation_id
    (its first message), turn (number of messages answered before), message_id,
    reply_to (null for a first message) and text without quotes; sorting by the
    first three gives reading order.

    A message answers the one that said most of what it quotes, in answer to the
    same deeper quote if there is one; of several, the latest before it.  Quotes
    that no earlier message said are dropped and link nothing.  Null texts are empty
    messages, rows without message_id are left out, and of rows that repeat a
    message_id one is kept.  Other columns are ignored; no rows give no rows.
    """
    rows = messages.select(F.col("message_id").cast("long").alias("message_id"), F.col("text").cast("string").alias("text"))
    rows = rows.where("message_id is not null").groupBy("message_id").agg(F.min("text").alias("text"))
    marks = "array<struct<mark:long,rank:int,size:long>>"
    parsed = stored(map_batches(rows, _parse, f"message_id long, text string, said array<long>, quoted {marks}"), "messages")
    quoted = _originals(parsed).groupBy("message_id", "rank", "reply_to").agg(F.sum("size").alias("size"))
    answers = quoted.groupBy("message_id").agg(F.max(F.struct("rank", "size", "reply_to"))["reply_to"].alias("reply_to"))
    linked = stored(parsed.select("message_id").join(answers, "message_id", "left"), "answers")

    # Doubling steps towards the first message: each message points to an ancestor and knows how far up it is.
    up = linked.select("message_id", F.coalesce("reply_to", "message_id").alias("top"), F.when(F.col("reply_to").isNull(), 0).otherwise(1).cast("long").alias("turn"))
    while True:
        above = up.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("turn").alias("more"))
        up = stored(up.join(above, "top").select("message_id", F.col("next").alias("top"), (F.col("turn") + F.col("more")).alias("turn"), F.col("more")), "threads")
        if up.where("more > 0").isEmpty():
            break
        up = up.drop("more")
    out = up.join(linked, "message_id").join(parsed.select("message_id", "text"), "message_id")
    return out.select(F.col("top").alias("conversation_id"), "turn", "message_id", "reply_to", "text")
