"""Chat transcripts for training, rebuilt from event logs.

A chat service logs what happens, not what a conversation finally says: answers arrive as streamed
deltas, messages are edited, answers are regenerated. ``final_messages`` folds such a log into the
messages that remain. ``render`` writes them in a template with turn marks, in which no text can
imitate a mark, and ``read_back`` recovers role, text and loss mask from the rendered form.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

HEAD, TAIL = "<|im_start|>", "<|im_end|>\n"
# Control strings of this and other chat templates: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>.
# One more backslash after the first character makes them plain text; reading takes one away.
ESCAPE = (r"([<\[])(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)", r"$1\\$2$3")
UNESCAPE = (r"([<\[])\\(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)", r"$1$2$3")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, *map(F.lit, ESCAPE))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, *map(F.lit, UNESCAPE))


def final_messages(events: DataFrame) -> DataFrame:
    """``conv_id, turn, seq, role, text``: what is left of each conversation's event log.

    ``events`` has ``conv_id, seq, kind, turn, role, text``. Taken by ``seq``, the kinds are

    * ``message``: a message begins at ``turn``, with its whole text or none yet;
    * ``delta``: more text for the message;
    * ``edit``: the message's text is replaced;
    * ``regenerate``: the message starts again with this text, and all later turns written so far,
      which answered the old one, are gone.

    A second ``message`` at a turn is a message of its own, after the first. Events before any
    ``message`` of their turn, and events of unknown kind, change nothing. A null text is empty, a
    null role an empty one, a null kind is a ``message``, null turns come first. Events of equal
    ``seq`` are taken in the order of their texts. Other columns are ignored; an empty log gives no
    rows. One shuffle by conversation; windows spill, so a conversation may be of any length.
    """
    e = events.select("conv_id", "seq", "turn", F.coalesce("role", F.lit("")).alias("role"),
                      F.coalesce("kind", F.lit("message")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"))
    e = e.filter(F.col("kind").isin("message", "delta", "edit", "regenerate"))
    log = Window.partitionBy("conv_id").orderBy("turn", "seq", "text")
    opens = F.col("kind") == "message"
    e = e.withColumn("message", F.sum(opens.cast("long")).over(log))
    e = e.withColumn("opened_at", F.max(F.when(opens, F.struct("turn", "message"))).over(log))
    e = e.filter(F.col("opened_at.turn").eqNullSafe(F.col("turn")))
    own = Window.partitionBy("conv_id", "message").orderBy("seq", "text")
    whole = Window.partitionBy("conv_id", "message")
    e = e.withColumn("n", F.row_number().over(own))
    e = e.withColumn("from", F.max(F.when(F.col("kind") != "delta", F.col("n"))).over(whole))
    # Regenerations of earlier turns: a message last written before one of them is gone.
    earlier = Window.partitionBy("conv_id").orderBy("message").rangeBetween(Window.unboundedPreceding, -1)
    e = e.withColumn("cut", F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).over(earlier))
    last = F.max("seq").over(whole)
    e = e.withColumn("last", last).filter(F.col("cut").isNull() | (F.col("last") > F.col("cut")))
    kept = e.filter(F.col("n") >= F.col("from")).groupBy("conv_id", "message").agg(
        F.first("turn").alias("turn"), F.min("seq").alias("seq"), F.min(F.struct("n", "role"))["role"].alias("role"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "text"))), lambda x: x["text"]), "").alias("text"))
    return kept.select("conv_id", "turn", F.col("message").alias("seq"), "role", "text")


def render(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, seq, formatted, loss_from, loss_to``: each message in the template.

    A conversation's training text is its messages' ``formatted`` joined in the order of ``seq``.
    The loss mask covers the characters from ``loss_from`` up to ``loss_to``: an assistant's text,
    and nothing (0 to 0) for other roles. Nulls are taken as empty.
    """
    role = F.replace(F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(HEAD), role, F.lit("\n"))
    text = escaped(F.coalesce("text", F.lit("")))
    learnt = F.coalesce(F.col("role") == "assistant", F.lit(False))
    return messages.select(
        "conv_id", "turn", "seq", F.concat(head, text, F.lit(TAIL)).alias("formatted"),
        F.when(learnt, F.length(head)).otherwise(0).cast("long").alias("loss_from"),
        F.when(learnt, F.length(head) + F.length(text)).otherwise(0).cast("long").alias("loss_to"))


def read_back(rendered: DataFrame) -> DataFrame:
    """``conv_id, turn, seq, role, text, loss_text``, recovered from the rendered messages."""
    body = F.substring("formatted", F.lit(len(HEAD) + 1), F.length("formatted") - len(HEAD) - len(TAIL))
    line = F.locate("\n", F.col("body"))
    # "\n" may follow an escaped backslash, so backslash pairs are set aside first.
    role = F.replace(F.replace(F.replace(F.substring("body", F.lit(1), line - 1), F.lit("\\\\"), F.lit("\0")),
                               F.lit("\\n"), F.lit("\n")), F.lit("\0"), F.lit("\\"))
    masked = F.substring("formatted", F.col("loss_from").cast("int") + 1, (F.col("loss_to") - F.col("loss_from")).cast("int"))
    return rendered.withColumn("body", body).select(
        "conv_id", "turn", "seq", unescaped(role).alias("role"),
        unescaped(F.substring("body", line + 1, F.length("body"))).alias("text"), unescaped(masked).alias("loss_text"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """One row per conversation to compare transcripts by: ``conv_id, n_turns, turns_sha256,
    loss_chars, loss_sha256, formatted_chars``, all read back from the rendered messages.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_sha256`` all text
    under the loss mask. Conversations stream through the tasks in order, one message at a time.
    """
    rows = read_back(rendered).repartition("conv_id").sortWithinPartitions("conv_id", "seq")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        conv, state, id_type = None, None, None

        def row() -> pa.RecordBatch:
            n, turns, chars, loss, formatted = state
            values = [n, turns.hexdigest(), chars, loss.hexdigest(), formatted]
            return pa.RecordBatch.from_arrays([pa.array([conv], id_type), *(pa.array([v]) for v in values)], names)

        for batch in batches:
            id_type = batch.column(0).type
            for conv_id, role, text, loss, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv_id != conv:
                    if state:
                        yield row()
                    conv, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += chars
        if state:
            yield row()

    kind = rendered.schema["conv_id"].dataType.simpleString()
    return rows.select("conv_id", "role", "text", "loss_text", "formatted_chars").mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
