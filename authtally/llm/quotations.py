"""Conversations rebuilt from messages that quote what they reply to.

A reply repeats words of the message it answers, one quote level further down. Where it repeats all of
them, older quotes included, one hash leads to the original. Otherwise each quoted passage is looked up
by itself and in parts, as replies shorten quotes, wrap their lines anew and answer in between. Linked
messages form a conversation; in the result each keeps only its own words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtally.llm.storage import written
from authtally.llm.texts import in_parts, utf8

LINE_END = re.compile(r"\r\n|[\n\v\f\r\x85\u2028\u2029]")
MARKS = re.compile(r"(?: {0,3}>)*")
SENTENCE_END = re.compile(r"(?<=[.!?:;]) ")
#: A parent has at least this share of one of the passages that stand at the first quote level.
SHARE = 0.5
#: Messages with one passage are looked through in blocks of this length, so no passage is one task's work.
BLOCK = "date_trunc('hour', sent_at)"

PART = pa.struct([("level", pa.int32()), ("passage", pa.int32()), ("reading", pa.int32()), ("size", pa.int64()), ("share", pa.float64()), ("hash", pa.int64())])
PARTS = "array<struct<level: int, passage: int, reading: int, size: long, share: double, hash: long>>"


def hashed(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def whole(lines: list[tuple[int, str]], least: int) -> bytes:
    """All words from quote level `least` on, however the lines are wrapped."""
    runs = groupby((line for line in lines if line[1] and line[0] >= least), lambda line: line[0])
    return blake2b("\n".join(f"{level - least} {' '.join(words for _, words in run)}" for level, run in runs).encode(), digest_size=16).digest()


def parts(lines: list[tuple[int, str]]) -> list[dict[str, object]]:
    """Passages of a message's own words and of the two nearest quote levels: each as a whole, by line and by sentence.

    Levels that hold no words are not counted, so the nearest quotes have level 1. Deeper quotes
    repeat what other messages say and are not needed to find the parent.
    """
    quoted = [level for level, words in lines if level and words]
    skipped = min(quoted, default=1) - 1
    out = []
    for passage, ((level, filled), run) in enumerate(groupby(lines, lambda line: (line[0], line[1] != ""))):
        level -= skipped if level else 0
        if not filled or level > 2:
            continue
        by_line = [words for _, words in run]
        text = " ".join(by_line)
        for reading, found in enumerate(([text], by_line, SENTENCE_END.split(text))):
            size = sum(map(len, found))
            out += [{"level": level, "passage": passage, "reading": reading, "size": len(x), "share": len(x) / size, "hash": hashed(x)} for x in found if reading == 0 or len(found) > 1]
    return out


def read_messages(messages: DataFrame) -> DataFrame:
    """(message_id, sent_at, own_text, said, quoted, parts): `said` stands for all of a message, `quoted` for all it quotes, or null."""
    kind = messages.schema["message_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            rows = []
            for text in utf8(batch):
                plain = LINE_END.split(text.decode(errors="replace"))
                marks = [MARKS.match(line)[0] for line in plain]
                lines = [(m.count(">"), " ".join(line[len(m) :].split()).lower()) for m, line in zip(marks, plain)]
                own = "\n".join(line for line, (level, _) in zip(plain, lines) if not level).strip("\n")
                rows.append((own, whole(lines, 0), whole(lines, 1) if any(level and words for level, words in lines) else None, parts(lines)))
            columns = zip(*rows) if rows else [[]] * 4
            made = [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.binary(), pa.list_(PART)))]
            yield pa.RecordBatch.from_arrays([batch.column("message_id"), batch.column("sent_at"), *made], names=["message_id", "sent_at", "own_text", "said", "quoted", "parts"])

    return messages.select("message_id", "sent_at", F.col("text").cast("string").alias("text")).mapInArrow(run, f"message_id {kind}, sent_at {messages.schema['sent_at'].dataType.simpleString()}, own_text string, said binary, quoted binary, parts {PARTS}")


def latest_before(asked: DataFrame, given: DataFrame) -> DataFrame:
    """(message_id, original): for each row of `asked` the last row of `given` with its passage that was sent earlier; both have (passage, sent_at, message_id)."""
    # Only passages that someone quotes matter as originals.
    given = given.join(asked.select("passage").distinct(), "passage", "left_semi")
    events = asked.withColumn("asks", F.lit(True)).unionByName(given.withColumn("asks", F.lit(False))).selectExpr("*", f"{BLOCK} as block", "if(asks, null, struct(sent_at, message_id)) as original")
    # The last original of earlier blocks, from one row per passage and block, and then that within the block.
    blocks = events.groupBy("passage", "block").agg(F.max("original").alias("last")).selectExpr("passage", "block", "max(last) over (partition by passage order by block rows between unbounded preceding and 1 preceding) as earlier")
    within = events.selectExpr("*", "max(original) over (partition by passage, block order by sent_at range between unbounded preceding and interval 1 microsecond preceding) as latest").filter("asks")
    return within.join(blocks, ["passage", "block"]).selectExpr("message_id", "coalesce(latest, earlier) as original").filter("original is not null")


def best_by_parts(replies: DataFrame, read: DataFrame) -> DataFrame:
    """(message_id, parent_id): of the last messages that have some part of what a reply quotes, the one that has most of it."""
    asked = written(replies.selectExpr("message_id", "sent_at", "inline(parts)").filter("level > 0").selectExpr("message_id", "sent_at", "level", "passage as place", "reading", "size", "share", "hash ^ (level - 1) as passage"))
    given = read.selectExpr("message_id", "sent_at", "inline(parts)").filter("level < 2").selectExpr("hash ^ level as passage", "sent_at", "message_id").distinct()
    given = written(given.join(asked.select("passage").distinct(), "passage", "left_semi"))
    # A message's own words lead to it; quotes that it shares with others only add to the evidence.
    found = latest_before(asked.filter("level = 1").select("passage", "sent_at", "message_id").distinct(), given).distinct()
    pairs = found.selectExpr("message_id", "original", "original.message_id as parent_id").join(asked.drop("sent_at"), "message_id")
    both = pairs.join(given.selectExpr("passage", "message_id as parent_id"), ["parent_id", "passage"])
    readings = both.groupBy("message_id", "original", "level", "place", "reading").agg(F.sum("size").alias("size"), F.sum("share").alias("share"))
    places = readings.groupBy("message_id", "original", "level", "place").agg(F.max("size").alias("size"), F.max("share").alias("share"))
    scores = places.groupBy("message_id", "original").agg(F.sum("size").alias("size"), F.expr("max(if(level = 1, share, 0D))").alias("share")).filter(f"share >= {SHARE}")
    return scores.groupBy("message_id").agg(F.max_by("original", F.struct("size", "original")).alias("original")).selectExpr("message_id", "original.message_id as parent_id")


def linked(messages: DataFrame) -> DataFrame:
    """(message_id, sent_at, own_text, parent_id): the message each one quotes, null where it quotes none.

    Where several messages have the quoted text, the parent is the last of them sent before the reply.
    Of several quoted messages, the parent is the one that most is quoted of. Of rows with one
    id, the first sent counts; those without id or time are left out.
    """
    known = messages.filter("message_id is not null and sent_at is not null").withColumn("text", F.col("text").cast("string"))
    known = known.groupBy("message_id").agg(F.min(F.struct("sent_at", "text")).alias("m")).select("message_id", "m.*")
    read = written(read_messages(known))
    replies = read.filter("quoted is not null")
    full = latest_before(replies.selectExpr("quoted as passage", "sent_at", "message_id"), read.selectExpr("said as passage", "sent_at", "message_id"))
    full = written(full.selectExpr("message_id", "original.message_id as parent_id"))
    parents = full.unionByName(best_by_parts(replies.join(full, "message_id", "left_anti"), read))
    return read.select("message_id", "sent_at", "own_text").join(parents, "message_id", "left")


def conversations(messages: DataFrame) -> DataFrame:
    """(conversation_id, turn, message_id, parent_id, sent_at, text): messages (message_id, sent_at, text) by conversation.

    The id of a conversation is that of its first message; `turn` is the number of replies between that
    and a message, so ordering by turn and sent_at puts replies after what they answer. Texts lose
    their quotes. Each pass doubles the distance a message looks back.
    """
    links = written(linked(messages))
    reach = links.selectExpr("message_id", "coalesce(parent_id, message_id) as conversation_id", "cast(parent_id is not null as int) as turn", "parent_id is null as done")
    while True:
        reach = written(reach)
        if reach.filter("not done").isEmpty():
            break
        further = reach.selectExpr("message_id as conversation_id", "conversation_id as next", "turn as more", "done as ends")
        open_ends = reach.filter("not done").join(further, "conversation_id").selectExpr("message_id", "next as conversation_id", "turn + more as turn", "ends as done")
        reach = reach.filter("done").unionByName(open_ends)
    return links.join(reach.drop("done"), "message_id").selectExpr("conversation_id", "turn", "message_id", "parent_id", "sent_at", "own_text as text")
