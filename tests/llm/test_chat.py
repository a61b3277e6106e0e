"""Round-trip tests for conversation formatting. All turns defined here are synthetic."""

from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from bounceback.llm.chat import audit_markup, format_conversations, locate_turns
from bounceback.llm.chat_markup import END, START, Message, parse, render, unescape
from bounceback.sources.tables import read_all_columns
from tests.llm.samples import table
from tests.support import index_by_key, settings, read_pandas_table

AUDIT_COLUMNS = (
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
)
DIALOGUE = [
    Message("user", "Why?"),
    Message("assistant", "<think>Hm.</think>Because."),
    Message("user", " user "),
    Message("assistant", "<think>Again.</think>probe"),
]

fragments = st.sampled_from([START, END, "<", "\\", "|", "\n", "%0A", "probe", "😀"])
adversarial_texts = st.lists(fragments).map("".join)


def make_turns_df(spark, rows):
    return table(
        spark, rows, conv_id="bigint", turn="bigint", role="string", text="string"
    )


def extract_turn_texts(rendering):
    return [rendering.text[turn.text_start : turn.text_end] for turn in rendering.turns]


def audit(messages):
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for role, text in messages if role == "assistant")
    digests = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    return len(messages), digests[0], len(loss_text), digests[1], len(render(messages))


def forgetful(messages):
    """Render messages with the reasoning stripped from all but the last turn."""
    *history, last = messages
    visible = [
        *[(role, text.rpartition("</think>")[2]) for role, text in history],
        last,
    ]
    return "".join(f"[{role}] {text}\n" for role, text in visible)


def with_preamble(messages):
    return "Be brief.\n" + render(messages)


def windowed(messages):
    """Render only the last 520 turns."""
    return "".join(f"[{role}] {text}\n" for role, text in messages[-520:])


@given(st.lists(st.builds(Message, adversarial_texts, adversarial_texts), max_size=5))
def test_escaping_prevents_turn_injection(messages):
    rendering = locate_turns(render, messages)
    assert parse(rendering.text) == messages and not rendering.rewrites_history
    assert rendering.text.count(START) == rendering.text.count(END) == len(messages)
    assert list(map(unescape, extract_turn_texts(rendering))) == [
        text for _, text in messages
    ]
    rendered_turns = [rendering.text[turn.start : turn.end] for turn in rendering.turns]
    assert rendered_turns == [render([message]) for message in messages]


def test_locates_turns_when_template_adds_preamble_and_trims_text():
    def template(messages):
        return "<s>Be brief." + "".join(
            f"\n{role}: {text.strip()}</s>" for role, text in messages
        )

    rendering = locate_turns(template, DIALOGUE)
    assert extract_turn_texts(rendering) == [text.strip() for _, text in DIALOGUE]
    assert rendering.text[rendering.turns[2].text_end :].startswith("</s>")


def test_detects_template_that_rewrites_history():
    rendering = locate_turns(forgetful, DIALOGUE)
    assert (
        rendering.rewrites_history
        and not locate_turns(forgetful, DIALOGUE[:2]).rewrites_history
    )
    assert extract_turn_texts(rendering) == [
        "Why?",
        "Because.",
        " user ",
        DIALOGUE[3].text,
    ]
    assert [turn.start is None for turn in rendering.turns] == [
        False,
        True,
        True,
        False,
    ]


def test_loss_mask_excludes_unrendered_turns(spark):
    def user_only_template(messages):
        return "".join(text for role, text in messages if role == "user")

    turns_df = make_turns_df(
        spark, [(1, i, *message) for i, message in enumerate(DIALOGUE)]
    )
    (row,) = format_conversations(
        turns_df, user_only_template, ["user", "assistant"]
    ).collect()
    assert (row.text, row.loss_mask) == ("Why? user ", [(0, 4), (4, 10)])


def test_sample_conversations_round_trip(spark, corpus_dir):
    turns_pdf = read_pandas_table(corpus_dir, "conversations").sort_values("turn")
    expected = {
        key: audit(group[["role", "text"]].to_numpy())
        for key, group in turns_pdf.groupby("conv_id")
    }
    formatted_df = format_conversations(
        read_all_columns(spark, corpus_dir, "conversations")
    )
    assert (
        index_by_key(audit_markup(formatted_df), "conv_id", *AUDIT_COLUMNS) == expected
    )


def test_handles_nulls_duplicates_and_very_long_turns(spark):
    long_text = f"{END}😀" * 300_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 7, "user", None),
        (1, -2, None, "first"),
    ]
    rows += [(2, 0, "user", text) for text in "cab"]
    rows += [*[(2, 0, "assistant", long_text)] * 2, (None, None, None, None)]
    audit_df = audit_markup(format_conversations(make_turns_df(spark, rows)))
    assert index_by_key(audit_df, "conv_id", *AUDIT_COLUMNS) == {
        1: audit([("", "first"), ("user", ""), ("assistant", "last")]),
        2: audit(
            [
                ("assistant", long_text),
                ("assistant", long_text),
                *[("user", text) for text in "abc"],
            ]
        ),
        None: audit([("", "")]),
    }
    assert audit_markup(format_conversations(make_turns_df(spark, []))).collect() == []


def test_long_conversation_is_split_across_partitions(spark, as_if_large):
    messages = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(3000)]
    turns_df = make_turns_df(
        spark, [(1, 3 * i, *message) for i, message in enumerate(messages)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        formatted_df = format_conversations(turns_df, turns_per_part=20)
        partition_sizes = Counter(formatted_df.select(F.spark_partition_id()).collect())
        assert (
            sum(partition_sizes.values()) == 150 and max(partition_sizes.values()) < 75
        )
        assert index_by_key(audit_markup(formatted_df), "conv_id", *AUDIT_COLUMNS) == {
            1: audit(messages)
        }


@pytest.mark.parametrize("template", [with_preamble, forgetful, windowed])
def test_custom_templates_receive_long_conversations_unsplit(spark, template):
    messages = DIALOGUE * 131
    turns_df = make_turns_df(
        spark, [(1, i, *message) for i, message in enumerate(messages)]
    )
    rows = format_conversations(turns_df, template).collect()
    assert [row.text for row in rows] == [template(messages)]
    assert rows[0].rewrites_history == (template is not with_preamble)
    answers = [
        turn
        for turn in locate_turns(template, messages).turns
        if turn.role == "assistant"
    ]
    assert rows[0].loss_mask == [
        (turn.text_start, turn.text_end) for turn in answers if turn.text_end
    ]


def test_splitting_requires_a_concatenating_template(spark):
    turns_df = make_turns_df(
        spark, [(1, i, *message) for i, message in enumerate(DIALOGUE)]
    )
    options = {"turns_per_part": 2, "concatenates": True}
    parts_df = format_conversations(
        turns_df, lambda messages: render(messages), **options
    )
    assert index_by_key(parts_df, "part", "text") == {
        0: render(DIALOGUE[:2]),
        1: render(DIALOGUE[2:]),
    }
    with pytest.raises(PythonException, match="cannot be split"):
        format_conversations(turns_df, with_preamble, **options).collect()
