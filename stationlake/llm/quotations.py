"""Conversations from messages that quote each other.

Replies by mail repeat what they answer behind ``>`` marks, one mark for each level. A message is taken
apart into its own paragraphs and the quoted ones. Quoted paragraphs are matched by a hash of their
words with the latest earlier messages that wrote them, which gives each reply the message it answers. The
result is the messages without quotes, in the order of the discussion.
"""

from __future__ import annotations

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.session import checkpoint_root

QUOTE = regex.compile(r"(?:[ \t]*>)*+")
PARSED = "struct<text:string,written:array<long>,quoted:array<struct<level:int,passage:long>>>"
PARSED_TYPE = pa.struct(
    [("text", pa.string()), ("written", pa.list_(pa.int64())), ("quoted", pa.list_(pa.struct([("level", pa.int32()), ("passage", pa.int64())])))]
)


def passage_hash(text: str) -> int:
    """A hash of the words, whatever their case and spacing."""
    return xxhash.xxh64_intdigest(" ".join(text.casefold().split())) - (1 << 63)


def parse_message(text: str | None) -> dict:
    """The message's own text, and the paragraphs at each quote level. A change of level ends a paragraph."""
    own, written, quoted, paragraph, level = [], [], [], [], 0

    def end() -> None:
        if paragraph:
            passage = passage_hash("\n".join(paragraph))
            quoted.append({"level": level, "passage": passage}) if level else written.append(passage)
            paragraph.clear()

    for line in (text or "").splitlines():
        marks = QUOTE.match(line)[0]
        now, rest = marks.count(">"), line[len(marks) :]
        if now != level or not rest.strip():
            end()
        level = now
        if rest.strip():
            paragraph.append(rest)
        if not now:
            own.append(line)
    end()
    return {"text": "\n".join(own).strip(), "written": written, "quoted": quoted}


def parsed(text: str | Column) -> Column:
    @F.arrow_udf(PARSED)
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array([parse_message(x.as_py()) for x in texts], PARSED_TYPE)

    return parse(text)


def reply_order(messages: DataFrame, group_col: str = "conv_id", order_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id, turn, role, text, reply_to, thread, depth``, ordered by conversation, thread and depth.

    Quotes are matched within a group such as a mailing list; ``order_col`` numbers its messages. A
    message answers the latest earlier message quoted at its lowest level; without one it begins a
    thread. A passage that several messages wrote belongs to the latest before the reply. Messages with the same number
    are all kept and share their links. Null and empty texts quote nothing.
    """
    checkpoint_root(messages.sparkSession)
    rows = messages.select(F.col(group_col).alias("conv_id"), F.col(order_col).alias("turn"), F.col(role_col).alias("role"), parsed(F.col(text_col)).alias("m"))
    rows = rows.checkpoint()
    written = rows.select("conv_id", "turn", F.explode("m.written").alias("passage"), F.lit(None).cast("int").alias("level"), F.col("turn").alias("source"))
    quotes = rows.select("conv_id", "turn", F.inline("m.quoted")).withColumn("source", F.lit(None).cast(rows.schema["turn"].dataType))
    # Within a message, quotes come before what it wrote itself, so that it never answers itself.
    so_far = Window.partitionBy("conv_id", "passage").orderBy("turn", F.col("level").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = written.unionByName(quotes).distinct().withColumn("source", F.last("source", ignorenulls=True).over(so_far))
    linked = latest.where("level is not null and source is not null")
    nearest = F.max(F.struct(-F.col("level"), "source"))["source"]
    answers = linked.groupBy("conv_id", "turn").agg(nearest.alias("reply_to"))
    nodes = rows.select("conv_id", "turn").distinct().join(answers, ["conv_id", "turn"], "left")

    # Every node points to an ancestor; following the pointer's own pointer doubles the distance each time.
    # Nodes whose pointer has reached the thread's first message are left alone.
    walk = nodes.select("conv_id", "turn", "reply_to", F.coalesce("reply_to", "turn").alias("thread"), F.col("reply_to").isNotNull().cast("long").alias("depth"))
    walk = walk.withColumn("moving", F.col("depth") > 0).checkpoint()
    while walk.where("moving").take(1):
        up = walk.where("depth > 0").select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("above"), F.col("depth").alias("more"))
        further = walk.where("moving").join(up, ["conv_id", "thread"], "left").select(
            "conv_id", "turn", "reply_to", F.coalesce("above", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("above").isNotNull().alias("moving"),
        )
        walk = walk.where("not moving").unionByName(further).checkpoint()
    same = rows.conv_id.eqNullSafe(walk.conv_id) & rows.turn.eqNullSafe(walk.turn)
    found = rows.join(walk, same, "left").select(rows.conv_id, rows.turn, "role", "m.text", "reply_to", "thread", F.coalesce("depth", F.lit(0)).alias("depth"))
    return found.orderBy("conv_id", "thread", "depth", "turn")
