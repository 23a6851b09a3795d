"""Conversations of typed parts as training text with a loss mask.

A message is a list of parts: text, image, audio or document. A visitor turns each part
into text: words as they are, an attachment into one placeholder. References to the
attachments, and the number of tokens that each placeholder stands for once a model's
encoder expands it, are kept in the order of the placeholders.

A turn reads ``<|im_start|>role``, a line break, its content and ``<|im_end|>`` with a line
break. Texts can't forge such marks: every ``<|`` in them gets a backslash in the middle,
one more than it may have there already, so that taking one out restores the text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|line|>"
PLACEHOLDERS = ("image", "audio", "document")
_SIGN = "\x01"
PARTS = "array<struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>>"


class TokenRates(NamedTuple):
    """What placeholders expand to: one token for each square patch of an image, so many
    for each second of sound and each page of a document."""
    patch: int = 28
    per_second: int = 25
    per_page: int = 1024


def text_parts(text: str) -> Column:
    """A plain text column as a message of one text part."""
    return F.array(F.struct(F.lit("text"), F.col(text), *[F.lit(None)] * 5)).cast(PARTS)


def escaped(text: str | Column) -> Column:
    """``text`` without any control mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: str | Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _visited(part: Column, rates: TokenRates) -> Column:
    """A part as shown before escaping, with its attachment (null for text)."""
    kind, side = part["kind"], lambda name: F.ceil(part[name] / rates.patch)
    tokens = (F.when(kind == "image", side("width") * side("height"))
              .when(kind == "audio", F.ceil(part["seconds"] * rates.per_second))
              .when(kind == "document", part["pages"].cast("long") * rates.per_page))
    attachment = F.struct(kind.alias("kind"), part["ref"].alias("ref"),
                          F.greatest(F.coalesce(tokens, F.lit(1)), F.lit(1)).cast("long").alias("tokens"))
    attached = kind.isin(*PLACEHOLDERS)
    words = F.replace(F.coalesce(part["text"], F.lit("")), F.lit(_SIGN), F.lit(_SIGN + "."))
    return F.struct(F.when(attached, F.concat(F.lit(_SIGN), kind)).otherwise(words).alias("shown"),
                    F.when(attached, attachment).alias("attachment"))


def _joined(shown: str) -> Column:
    """Visited parts end to end. They are escaped together, as a mark may span two texts;
    until then a sign, doubled by a dot where texts hold it, stands before each attachment."""
    text = escaped(F.coalesce(F.array_join(shown, ""), F.lit("")))
    for kind in PLACEHOLDERS:
        text = F.replace(text, F.lit(_SIGN + kind), F.lit(f"<|{kind}|>"))
    return F.replace(text, F.lit(_SIGN + "."), F.lit(_SIGN))


def format_conversations(messages: DataFrame, trained: tuple[str, ...] = ("assistant",),
                         rates: TokenRates = TokenRates()) -> DataFrame:
    """One row per conversation of ``messages(conv_id, turn, role, parts)``.

    Returns ``conv_id``, ``text``, ``loss`` (start and length, in characters, of each content
    that a model is trained on: those of the roles ``trained``) and ``attachments`` (turn,
    kind, ref and tokens, one per placeholder in the order of the text).

    Turns follow ``turn``, a missing number first, equal numbers by role and content;
    repeated rows stay repeated. A null role, text or list of parts counts as empty, a part
    of unknown kind as text, and an attachment of unknown size expands to one token. Other
    columns are ignored. A conversation is one training example and hence one row, so its
    turns meet in one task.
    """
    seen = F.transform(F.filter("parts", lambda p: p.isNotNull()), lambda p: _visited(p, rates))
    turns = (messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), seen.alias("seen"))
             .select("conv_id", "turn", "role", _joined("seen.shown").alias("content"),
                     F.filter("seen.attachment", lambda a: a.isNotNull()).alias("attached"))
             .withColumn("head", F.concat(F.lit(START), F.replace(escaped("role"), F.lit("\n"), F.lit(LINE)), F.lit("\n"))))
    earlier = (Window.partitionBy("conv_id").orderBy("turn", "role", "content", "attached")
               .rowsBetween(Window.unboundedPreceding, -1))
    size = F.length("head") + F.length("content") + len(END)
    placed = (turns.withColumn("start", F.coalesce(F.sum(size).over(earlier), F.lit(0)).cast("int"))
              .withColumn("index", F.count("*").over(earlier).cast("int")))
    attached = F.transform("attached", lambda a: F.struct(F.col("index").alias("turn"), a["kind"].alias("kind"),
                                                          a["ref"].alias("ref"), a["tokens"].alias("tokens")))
    turn = F.struct("start", "head", "content", F.col("role").isin(*trained).alias("trained"), attached.alias("attached"))
    return placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit(END))), "").alias("text"),
        F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: F.struct(
            (t["start"] + F.length(t["head"])).alias("start"), F.length(t["content"]).alias("length"))).alias("loss"),
        F.flatten(F.transform("turns", lambda t: F.coalesce(t["attached"], F.array()))).alias("attachments"))


def read_turns(text: str | Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``content``, in which
    placeholders stand for attachments."""
    marked = F.filter(F.split(text, END.replace("|", r"\|")), lambda turn: turn != "")
    return F.transform(marked, lambda turn: F.struct(
        unescaped(F.replace(F.substring_index(F.substr(turn, F.lit(len(START) + 1)), "\n", 1), F.lit(LINE), F.lit("\n"))).alias("role"),
        unescaped(F.substr(turn, F.locate("\n", turn) + 1)).alias("content")))


def read_trained(text: str, loss: str) -> Column:
    """The contents under the loss mask of a formatted text, in order."""
    return F.transform(loss, lambda span: unescaped(F.substr(F.col(text), span["start"] + 1, span["length"])))
