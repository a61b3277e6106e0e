"""Format conversations with an arbitrary chat template and locate each turn in the output.

The template is treated as a black-box function from messages to a string, and is called on each
prefix of the conversation. The suffix added to the previous output is the span of the new turn.
Rendering again with a sentinel in place of the turn's text gives the offsets of that text. If an
output does not start with the previous output, the template rewrites history.
"""

import hashlib
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from bounceback.llm import chat_markup
from bounceback.llm.chat_markup import Message
from bounceback.llm.texts import sanitize_text
from bounceback.operators.ordered import add_running_aggregates, inclusive, whole

Template = Callable[[Sequence[Message]], str]

# Rendering every prefix is quadratic in the number of turns. This limit bounds time and memory
# for templates that only concatenate turns, where the parts concatenate to the full output.
TURNS_PER_PART = 256

_SPAN_FIELDS = ("start", "end", "text_start", "text_end")
_TURN_TYPE = pa.struct({"role": pa.string(), **dict.fromkeys(_SPAN_FIELDS, pa.int64())})
_RENDERING_TYPE = pa.struct(
    {"text": pa.string(), "turns": pa.list_(_TURN_TYPE), "rewrites_history": pa.bool_()}
)
_DIGEST_FIELDS = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
    "rewrites_history": pa.bool_(),
}
_DIGEST_BATCH_SIZE = 4096


class TurnSpan(NamedTuple):
    """Zero-based code point offsets of a turn (including markup) and of its text.

    ``start`` and ``end`` are None if the turn rewrote earlier turns or was itself rewritten.
    ``text_start`` and ``text_end`` are None if the template does not emit the text exactly once.
    """

    role: str
    start: int | None
    end: int | None
    text_start: int | None
    text_end: int | None


class RenderedConversation(NamedTuple):
    """A formatted conversation and its turn spans."""

    text: str
    turns: list[TurnSpan]
    rewrites_history: bool


def locate_turns(
    template: Template, messages: Sequence[Message]
) -> RenderedConversation:
    """Render each prefix to find turn spans. Rewritten turns are located in the final output."""
    text, valid_spans, rewrites_history = "", {}, False
    for index, message in enumerate(messages):
        prefix = messages[: index + 1]
        prev_text, text = text, template(prefix)
        if text.startswith(prev_text):
            text_span = _find_text_span(template, prefix, index, text)
            valid_spans[index] = TurnSpan(
                message.role, len(prev_text), len(text), *text_span
            )
        else:
            rewrites_history = True
            valid_spans = {
                i: span
                for i, span in valid_spans.items()
                if text.startswith(prev_text[: span.end])
            }
    turns = [
        valid_spans.get(index)
        or TurnSpan(role, None, None, *_find_text_span(template, messages, index, text))
        for index, (role, _) in enumerate(messages)
    ]
    return RenderedConversation(text, turns, rewrites_history)


def format_conversations(
    turns: DataFrame,
    template: Template = chat_markup.render,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
    concatenates: bool = False,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, ``n_parts``, the fields of ``RenderedConversation``, and
    ``loss_mask``: the ``start`` and ``end`` offsets of each text whose role is in ``loss_roles``.

    A template may depend on any earlier turn, so each conversation is rendered as a single part.
    The exceptions are ``chat_markup.render`` and templates passed with ``concatenates=True``, which
    declares that they render each turn independently and concatenate the results. For these, a
    conversation longer than ``turns_per_part`` is split into parts that can be rendered in separate
    tasks. An error is raised if a part violates the ``concatenates`` assumption.

    Null roles and texts are treated as empty strings, null turns sort last, and null IDs form one
    conversation. Rows with the same turn are all kept, ordered by role and, within a part, by text.
    """
    turns_df = turns.select(
        "conv_id",
        F.isnull("turn").alias("lacks_turn"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    order_cols = ["lacks_turn", "turn", "role"]
    if concatenates or template is chat_markup.render:
        turns_df = _assign_parts(turns_df, order_cols, turns_per_part)
    else:
        turns_df = turns_df.withColumns({"part": F.expr("0L"), "n_parts": F.expr("1L")})

    def render_part(messages: list[Message]) -> RenderedConversation:
        rendered = locate_turns(template, messages)
        if concatenates and rendered.text != "".join(
            template([message]) for message in messages
        ):
            raise ValueError(
                "The template does more than concatenate turns, so it cannot be split"
            )
        return rendered

    @F.arrow_udf(from_arrow_type(_RENDERING_TYPE))
    def render_udf(conversations: pa.Array) -> pa.Array:
        return pa.array(
            [render_part(_to_messages(conv.values)) for conv in conversations],
            _RENDERING_TYPE,
        )

    return (
        turns_df.groupBy("conv_id", "part", "n_parts")
        .agg(
            F.sort_array(F.collect_list(F.struct(*order_cols, "text"))).alias(
                "messages"
            )
        )
        .select("conv_id", "part", "n_parts", render_udf("messages").alias("rendering"))
        .select("conv_id", "part", "n_parts", "rendering.*")
        .withColumn("loss_mask", _loss_mask(loss_roles))
    )


def audit_markup(formatted_df: DataFrame) -> DataFrame:
    """Parse ``chat_markup`` output and compute checksums to verify its content and loss masks.

    Returns one row per ``conv_id`` with ``n_turns``; ``turns_sha256`` over each role and text, both
    newline-terminated; ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss mask;
    ``formatted_chars`` and ``rewrites_history``. SHA-256 must be computed sequentially, so the
    parts of a long conversation stream through one task in order. Other rows are not shuffled.
    """
    parts_df = formatted_df.select(
        "conv_id", "part", "n_parts", "text", "loss_mask", "rewrites_history"
    )
    multipart_df = (
        parts_df.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    output_schema = parts_df.select("conv_id").schema
    for field in from_arrow_schema(pa.schema(_DIGEST_FIELDS)):
        output_schema = output_schema.add(field)
    return (
        parts_df.where("n_parts = 1")
        .union(multipart_df)
        .mapInArrow(_digest_conversations, output_schema)
    )


def _assign_parts(
    turns_df: DataFrame, order_cols: Sequence[str], turns_per_part: int
) -> DataFrame:
    """Add each turn's zero-based ``part`` index and its conversation's ``n_parts``."""
    numbered_df = add_running_aggregates(
        turns_df.withColumns(
            {"text_hash": F.xxhash64("text"), "row_no": F.monotonically_increasing_id()}
        ),
        ["conv_id"],
        [*order_cols, "text_hash"],
        spread=["row_no"],
        position=inclusive(F.sum, F.lit(1)),
        n_turns=whole(F.sum, F.lit(1)),
    )
    return numbered_df.selectExpr(
        "*",
        f"(position - 1) div {turns_per_part:d} as part",
        f"(n_turns - 1) div {turns_per_part:d} + 1 as n_parts",
    )


def _to_messages(turns: pa.StructArray) -> list[Message]:
    return list(
        map(Message, turns.field("role").tolist(), turns.field("text").tolist())
    )


def _loss_mask(roles: Collection[str]) -> Column:
    def to_loss_span(turn: Column) -> Column:
        span = F.struct(turn.text_start.alias("start"), turn.text_end.alias("end"))
        return F.when(turn.role.isin(*roles) & turn.text_end.isNotNull(), span)

    return F.array_compact(F.transform("turns", to_loss_span))


def _find_text_span(
    template: Template, messages: Sequence[Message], index: int, rendered: str
) -> tuple[int | None, int | None]:
    """Return the offsets of one message's text in ``rendered``, the template's full output."""
    sentinel = "probe"
    while sentinel in rendered:
        sentinel += sentinel
    substituted = [
        *messages[:index],
        messages[index]._replace(text=sentinel),
        *messages[index + 1 :],
    ]
    segments = template(substituted).split(sentinel)
    if (
        len(segments) == 2
        and rendered.startswith(segments[0])
        and rendered.endswith(segments[1])
    ):
        start = len(segments[0])
        end = len(rendered) - len(segments[1])
        if start <= end:
            return start, end
    return None, None


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    parts = (
        (conv_id, part)
        for batch in batches
        for conv_id, part in zip(batch["conv_id"], batch.to_pylist(), strict=True)
    )
    ids, digests = [], []
    for conv_id, group in groupby(parts, itemgetter(0)):
        if len(ids) == _DIGEST_BATCH_SIZE:
            yield _build_digest_batch(ids, digests)
            ids, digests = [], []
        ids.append(conv_id)
        digests.append(_digest_conversation(map(itemgetter(1), group)))
    if ids:
        yield _build_digest_batch(ids, digests)


def _build_digest_batch(ids: list[pa.Scalar], digests: list[tuple]) -> pa.RecordBatch:
    batch = pa.RecordBatch.from_struct_array(
        pa.array(digests, pa.struct(_DIGEST_FIELDS))
    )
    return batch.add_column(0, "conv_id", pa.array(ids, ids[0].type))


def _digest_conversation(parts: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    rewrites_history = False
    for part in parts:
        text = part["text"]
        messages = chat_markup.parse(text)
        loss_segments = (
            text[span["start"] : span["end"]] for span in part["loss_mask"]
        )
        loss_text = "".join(map(chat_markup.unescape, loss_segments))
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in messages).encode()
        )
        loss_hash.update(loss_text.encode())
        n_turns += len(messages)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
        rewrites_history |= part["rewrites_history"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )
