"""Turn messages that quote each other into reply-ordered conversations without quotes.

Lines that begin with ``>`` are quoted, one level per mark.  Neighbouring lines
of one level form a passage.  Passages and original messages are normalised and
hashed, so a grouped join finds what each passage quotes, also when only some
of its lines are left or line breaks moved.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Turns of a conversation in which a quoted text is looked up at once.
SPAN = 1000
_MARKS = re.compile(r"(?:[ \t]?>)+")
_INTRODUCES = re.compile(r"(wrote|writes|schrieb|a écrit|escribió)\s*:\s*$", re.IGNORECASE)


def split_quotes(text: str | None) -> tuple[str, list[dict]]:
    """A message's own text, and its quoted passages with their levels, in order.

    A line that introduces a quotation ("... wrote:") belongs to neither.
    """
    own: list[str] = []
    passages: list[dict] = []
    last = 0
    for line in (text or "").splitlines():
        marks = _MARKS.match(line)
        level = marks.group().count(">") if marks else 0
        if not level:
            own.append(line)
        else:
            while not last and own and (_INTRODUCES.search(own[-1]) or not own[-1].strip()):
                own.pop()
            if level != last:
                passages.append({"level": level, "lines": []})
            passages[-1]["lines"].append(line[marks.end() :].strip())
        last = level
    return "\n".join(own).strip(), passages


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    passages = pa.list_(pa.struct([("level", pa.int32()), ("lines", pa.list_(pa.string()))]))
    for batch in batches:
        parts = [split_quotes(text) for text in batch["text"].to_pylist()]
        yield pa.record_batch([batch["thread"], batch["time"], batch["role"], batch["message"], pa.array([x for x, _ in parts], pa.string()), pa.array([x for _, x in parts], passages)], ["thread", "time", "role", "message", "text", "passages"])


def _normal_hash(text: Column) -> Column:
    """Hash of the letters and digits alone, in lower case; null if there is none."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "")
    return F.when(plain != "", F.xxhash64(plain, F.length(plain)))


def _roots(replies: DataFrame) -> DataFrame:
    """For each message the first of its chain of replies, and how far it is: every round doubles the steps taken."""
    up = replies.select("message", F.coalesce("reply_to", "message").alias("root"), F.col("reply_to").isNotNull().cast("int").alias("depth")).checkpoint()
    while True:
        above = up.select(F.col("message").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        longer = up.join(above, "root").select("message", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), (F.col("more") > 0).alias("moved")).checkpoint()
        up = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return up


def _latest_before(asked: DataFrame, originals: DataFrame) -> DataFrame:
    """For each different ``thread``, ``hash`` and ``time`` of ``asked`` the latest earlier ``original``, where there is one.

    The answer lies in the same span of turns, or it is the last original of an
    earlier span.  Spans have few different turns, and a conversation few spans.
    """
    key, span = ["thread", "hash"], F.floor(F.col("time") / SPAN).alias("span")
    given = originals.groupBy(*key, "time").agg(F.min("message").alias("message")).select(*key, span, "time", F.struct("time", "message").alias("original"))
    wanted = asked.where("hash is not null and time is not null").select(*key, span, "time").distinct()

    def earlier(asks: DataFrame, answers: DataFrame, group: list[str], order: str, name: str) -> DataFrame:
        both = answers.withColumn("asks", F.lit(False)).unionByName(asks.withColumn("asks", F.lit(True)), allowMissingColumns=True)
        before = Window.partitionBy(*group).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
        return both.withColumn(name, F.max("original").over(before)).where("asks").drop("asks", "original")

    near = earlier(wanted, given, [*key, "span"], "time", "near")
    last = given.groupBy(*key, "span").agg(F.max("original").alias("original"))
    far = earlier(wanted.select(*key, "span").distinct(), last, key, "span", "far")
    found = near.join(far, [*key, "span"]).select(*key, "time", F.coalesce("near", "far").alias("original"))
    return found.where("original is not null")


def link_quotations(messages: DataFrame, *, thread: str = "conv_id", time: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per different message, ordered so that replies follow what they reply to.

    Columns: ``conv_id``, ``turn`` and ``role`` of the message, its own ``text``
    without quotes, ``n_quotes`` (passages) and ``n_linked`` (those whose original was found),
    ``reply_to`` (the turn it replies to, in its conversation), ``root`` (the turn
    that began its chain of replies) and ``depth`` (replies from there).

    A passage's original is the latest earlier message of the same conversation
    whose own text it equals, as a whole or by a line.  The message replies to the
    original of its last passage of the lowest level.  Without one, or if turn or conversation
    is null, it begins a chain.  Rows that repeat whole are one message.  Null text is empty.

    Messages with one hash are looked up by spans of turns, so a text that many
    messages of a long conversation share never gathers in one task.
    """
    named = messages.select(F.col(thread).alias("thread"), F.col(time).cast("long").alias("time"), F.col(role).cast("string").alias("role"), F.col(text).alias("text"))
    numbered = named.withColumn("message", F.xxhash64("thread", "time", "role", "text")).dropDuplicates(["message"])
    kinds = dict(named.dtypes)
    parsed = numbered.mapInArrow(_parse, f"thread {kinds['thread']}, time long, role string, message long, text string, passages array<struct<level: int, lines: array<string>>>").checkpoint()

    units = F.explode(F.array_distinct(F.concat(F.array("text"), F.split("text", "\n"))))
    originals = (
        parsed.where("thread is not null and time is not null").select("thread", "time", "message", units.alias("unit"))
        .select("thread", _normal_hash(F.col("unit")).alias("hash"), "time", "message").where("hash is not null")
    )
    passages = parsed.select("thread", "time", "message", F.posexplode("passages").alias("place", "passage"))
    # The whole passage comes first, then its lines.
    pieces = F.posexplode(F.concat(F.array(F.array_join("passage.lines", "\n")), F.col("passage.lines")))
    asked = passages.select("thread", "time", "message", "place", "passage.level", pieces.alias("piece", "unit")).withColumn("hash", _normal_hash(F.col("unit")))
    linked = (
        asked.join(_latest_before(asked, originals), ["thread", "hash", "time"])
        .groupBy("message", "place", "level").agg(F.min(F.struct("piece", "original")).alias("found"))
        .groupBy("message").agg(F.count("*").alias("n_linked"), F.min(F.struct("level", (-F.col("place")).alias("last"), F.col("found.original").alias("original"))).alias("nearest"))
        .select("message", "n_linked", F.col("nearest.original.message").alias("reply_to"), F.col("nearest.original.time").alias("reply_time"))
    )
    replies = parsed.join(linked, "message", "left").checkpoint()
    starts = parsed.select(F.col("message").alias("root"), F.col("time").alias("root_time"))
    return (
        replies.join(_roots(replies), "message").join(starts, "root")
        .select(
            F.col("thread").alias("conv_id"), F.col("time").alias("turn"), "role", "text",
            F.size("passages").cast("long").alias("n_quotes"), F.coalesce("n_linked", F.lit(0)).cast("long").alias("n_linked"),
            F.col("reply_time").alias("reply_to"), F.col("root_time").alias("root"), "depth",
        )
        .orderBy("conv_id", "root", "turn", "role", "text")
    )
