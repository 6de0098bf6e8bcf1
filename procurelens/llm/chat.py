"""Training text from conversation logs.

A log records how a conversation came about: messages, streamed pieces of
them, edits and regenerated answers.  Sorted by sequence number and folded, it
gives the messages that stood in the end.  They are rendered with a marker
around each turn; inside texts the markers' spelling is escaped, so the output
can always be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn ", "</turn>\n"
#: Spellings that must not stand inside a text, and what stands for them; the first is escaped first and restored last.
ESCAPES = (("\\", "\\b"), ("<turn", "\\lturn"), ("</turn", "\\l/turn"))
#: Besides, a role must not end its marker.
ROLE_ESCAPES = (*ESCAPES, (">", "\\g"))


def escape(text: Column, pairs: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    """``text`` without any marker's spelling."""
    for plain, safe in pairs:
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column, pairs: tuple[tuple[str, str], ...] = ESCAPES) -> Column:
    """What ``escape`` was given."""
    for plain, safe in reversed(pairs):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, messages): an array of (role, text) for each conversation.

    ``events`` has conv_id, seq, kind, role and text.  Kinds: ``message`` (or
    NULL) opens a message; ``delta`` adds to the open one; ``edit`` replaces
    what it said so far; ``regenerate`` opens a message in place of the one
    before it.  A log that starts with a delta or an edit opens a message with
    it.  Every row counts, repeated ones too; ties in ``seq`` follow kind, role
    and text.  NULL roles and texts are empty; a NULL ``seq`` comes first; rows
    with a NULL ``conv_id`` are one conversation.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit("message")).alias("kind"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    logs = events.groupBy("conv_id").agg(F.sort_array(F.collect_list(event)).alias("log"))
    # Where messages begin, then the events of each.
    opened = logs.withColumn("at", F.expr("filter(transform(log, (e, i) -> if(i = 0 or e.kind in ('message', 'regenerate'), i, -1)), i -> i >= 0)"))
    parts = opened.select("conv_id", F.expr("transform(at, (a, k) -> slice(log, a + 1, coalesce(get(at, k + 1), size(log)) - a))").alias("parts"))
    stood = parts.select("conv_id", F.expr("filter(parts, (p, k) -> coalesce(get(parts, k + 1)[0].kind, '') <> 'regenerate')").alias("parts"))
    # An edit makes what came before it void: keep the events from the last one on.
    last_edit = "array_position(reverse(transform(p, e -> e.kind)), 'edit')"
    text = f"array_join(transform(if({last_edit} > 0, slice(p, -cast({last_edit} as int), cast({last_edit} as int)), p), e -> e.text), '')"
    return stood.select("conv_id", F.expr(f"transform(parts, p -> named_struct('role', p[0].role, 'text', {text}))").alias("messages"))


def format_conversations(events: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """(conv_id, segments, formatted): the training text of each conversation in ``events``.

    ``segments`` are (text, loss) whose texts joined give ``formatted``; ``loss``
    marks the messages of the role ``learn_from``, without the markers around
    them.  See ``final_messages`` for the input.
    """
    messages = final_messages(events)

    def turn(m: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(OPEN), escape(m["role"], ROLE_ESCAPES), F.lit(">")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(m["text"]).alias("text"), (m["role"] == learn_from).alias("loss")),
            F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")),
        )

    segments = messages.select("conv_id", F.flatten(F.transform("messages", turn)).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The array of (role, text) that a formatted conversation was made from."""

    def turn(part: Column) -> Column:
        end = F.locate(">", part)
        role = F.substring(part, F.lit(len(OPEN) + 1), end - F.lit(len(OPEN) + 1))
        return F.struct(unescape(role, ROLE_ESCAPES).alias("role"), unescape(F.substr(part, end + 1)).alias("text"))

    return F.transform(F.filter(F.split(formatted, CLOSE), lambda p: p != ""), turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
