"""Chat conversations as token sequences that share their common turns.

Conversations that begin with the same turns form a prefix tree.  A pack lays
such trees out depth first: a shared turn is written once, the position ids of
a turn continue those of the turn before it in the conversation, and each turn
lists the token intervals of its ancestors, which are all that it may attend
to besides itself.

Template: ``[INST]text[/INST]`` for a user, ``text</s>`` for an assistant and
``[ROLE]name[/ROLE]text</s>`` for any other role.  Inside texts, a control
string gets a backslash after its first character (one more if it has some),
which is undone on reading.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.llm.tokens import Tokenizer

#: Tokens of a pack; a longer conversation has a pack of its own.
PACK_TOKENS = 8192
#: Conversations of a pack, which may be many where they are copies.
PACK_MEMBERS = 4096

_NAMES = r"(/?(?:INST\]|ROLE\]|s>))"
CONTROL = re.compile(r"([\[<])(\\*)" + _NAMES)
ESCAPED = re.compile(r"([\[<])\\(\\*)" + _NAMES)

SEGMENTS = (
    "array<struct<start:int,end:int,parent:int,loss_start:int,loss_end:int,attends:array<struct<start:int,end:int>>>>"
)


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """A turn's opening mark, escaped text and closing mark."""
    if role == "user":
        return "[INST]", escape(text), "[/INST]"
    opening = "" if role == "assistant" else f"[ROLE]{escape(role)}[/ROLE]"
    return opening, escape(text), "</s>"


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    if formatted.startswith("[INST]"):
        return "user", unescape(formatted[len("[INST]") : -len("[/INST]")])
    role, body = "assistant", formatted[: -len("</s>")]
    if formatted.startswith("[ROLE]"):
        role, body = body[len("[ROLE]") :].split("[/ROLE]", 1)
    return unescape(role), unescape(body)


class _Pack:
    """A prefix tree under construction, and the path of the last conversation in it."""

    def __init__(self, encode):
        self.encode = encode
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.segments: list[dict] = []
        self.members: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        n = 0
        while n < min(len(turns), len(self.path)) and self.path[n][0] == turns[n]:
            n += 1
        return n

    def add(self, name: object, turns: list[tuple[str, str]], coded: list[list[list[int]]]) -> None:
        """Add a conversation; ``coded`` has the tokens of its turns that are not shared."""
        del self.path[len(turns) - len(coded) :]
        for turn, (opening, body, closing) in zip(turns[len(turns) - len(coded) :], coded):
            parent = self.path[-1][1] if self.path else -1
            attends, position = [], 0
            if self.path:
                above = self.segments[parent]
                attends = [dict(x) for x in above["attends"]]
                if attends and attends[-1]["end"] == above["start"]:
                    attends[-1]["end"] = above["end"]
                else:
                    attends.append({"start": above["start"], "end": above["end"]})
                position = sum(x["end"] - x["start"] for x in attends)
            start, text = len(self.tokens), len(self.tokens) + len(opening)
            self.tokens += opening + body + closing
            self.positions += range(position, position + len(self.tokens) - start)
            learned = text + len(body) if turn[0] == "assistant" else text
            self.path.append((turn, len(self.segments)))
            self.segments.append({
                "start": start, "end": len(self.tokens), "parent": parent,
                "loss_start": text, "loss_end": learned, "attends": attends,
            })
        self.members.append({"conversation": name, "segment": self.path[-1][1]})

    def row(self) -> dict:
        return {
            "tokens": np.array(self.tokens, np.int32), "positions": np.array(self.positions, np.int32),
            "segments": self.segments, "members": self.members,
        }


def pack_conversations(
    turns: DataFrame,
    tokenizer: Tokenizer,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    pack_tokens: int = PACK_TOKENS,
) -> DataFrame:
    """All conversations as packs of shared prefix trees.

    Returns one row per pack: ``tokens``, ``positions``, ``segments`` (one per
    turn: token range, parent segment, range under the loss, intervals of its
    ancestors) and ``members`` (each conversation and its last segment).

    Null roles and texts are empty.  Turns with equal numbers are ordered by
    role and text, and repeated rows are repeated turns.  Conversations are
    sorted by their turns and cut into ranges, so a first turn that very many
    share is spread over tasks; each pack then repeats it once.
    """
    spark = turns.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    said = F.struct(
        F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")
    )
    talks = turns.groupBy(F.col(conversation).alias("name")).agg(F.array_sort(F.collect_list(said)).alias("turns"))
    talks = talks.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    talks = talks.repartitionByRange("path", "name").sortWithinPartitions("path", "name")
    name_type = talks.schema["name"].dataType
    members = T.ArrayType(T.StructType([T.StructField("conversation", name_type), T.StructField("segment", T.IntegerType())]))
    schema = T.StructType.fromDDL(f"tokens array<int>, positions array<int>, segments {SEGMENTS}").add("members", members)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        encode = shared.value.encode
        pack = _Pack(encode)
        code = lambda rest: [[encode(part) for part in turn_parts(*t)] for t in rest]
        for batch in batches:
            done = []
            for name, said in zip(batch.column("name").to_pylist(), batch.column("turns").to_pylist()):
                talk = [(t["role"], t["text"]) for t in said]
                coded = code(talk[pack.shared(talk) :])
                more = sum(len(part) for parts in coded for part in parts)
                if pack.members and (len(pack.tokens) + more > pack_tokens or len(pack.members) >= PACK_MEMBERS):
                    done.append(pack.row())
                    pack = _Pack(encode)
                    coded = code(talk)
                pack.add(name, talk, coded)
            yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if pack.members:
            yield pa.RecordBatch.from_pylist([pack.row()], schema=arrow)

    return talks.select("name", "turns").mapInArrow(build, schema)


def read_conversations(packs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """The conversations of packs, read back from the tokens.

    Returns ``conversation``, ``turns`` (``role`` and ``text``), ``formatted``
    (the text as the model sees it) and ``learned`` (all text under the loss).
    """
    shared = packs.sparkSession.sparkContext.broadcast(tokenizer)
    name_type = packs.schema["members"].dataType.elementType["conversation"].dataType
    schema = T.StructType([
        T.StructField("conversation", name_type),
        *T.StructType.fromDDL("turns array<struct<role:string,text:string>>, formatted string, learned string"),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(schema)
        decode = shared.value.decode
        for batch in batches:
            for row in range(len(batch)):
                pack = {n: batch.column(n)[row].as_py() for n in ("segments", "members")}
                tokens = batch.column("tokens")[row].values.to_numpy().tolist()
                segments = pack["segments"]
                texts = [decode(tokens[s["start"] : s["end"]]) for s in segments]
                learned = [unescape(decode(tokens[s["loss_start"] : s["loss_end"]])) for s in segments]
                parsed = [dict(zip(("role", "text"), parse_turn(t))) for t in texts]
                out = []
                for member in pack["members"]:
                    path, at = [], member["segment"]
                    while at >= 0:
                        path.append(at)
                        at = segments[at]["parent"]
                    path.reverse()
                    out.append({
                        "conversation": member["conversation"],
                        "turns": [parsed[i] for i in path],
                        "formatted": "".join(texts[i] for i in path),
                        "learned": "".join(learned[i] for i in path),
                    })
                yield pa.RecordBatch.from_pylist(out, schema=arrow)

    return packs.select("tokens", "segments", "members").mapInArrow(read, schema)


def conversation_digests(turns: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Per conversation, sizes and digests of what its pack holds, to compare with the source."""
    talks = read_conversations(pack_conversations(turns, tokenizer), tokenizer)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return talks.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
