import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from floatframe.llm.chat import (
    CHATML,
    ChatTemplate,
    format_conversations,
    extract_loss_text,
)
from floatframe.llm.queries import chat_digests
from tests.llm.corpora import (
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

# All turns in this module are synthetic. These fragments try to inject template markers and escape sequences.
ADVERSARIAL_FRAGMENTS = (
    "### ",
    "#",
    ": ",
    ":",
    " ",
    "</turn>",
    "</turn",
    ">",
    "\n",
    "\\",
    "\\{",
    "{open}",
    "\\{brace}",
    "close}",
)
ADVERSARIAL_FRAGMENTS += (
    "<|im_start|>",
    "<|im_end|>",
    "assistant",
    "é😀",
    "\0",
    "\ufeff",
)


def make_conversations(spark, rows):
    return with_conflicting_columns(
        spark,
        table(
            rows,
            conv_id=pa.int64(),
            turn=pa.int64(),
            role=pa.string(),
            text=pa.string(),
        ),
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML])
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(0)

    def generate_content():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(6)))

    conversations = [
        [
            (rng.choice(["assistant", "user", generate_content()]), generate_content())
            for _ in range(4)
        ]
        for _ in range(500)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    formatted_df = format_conversations(make_conversations(spark, rows[::-1]), template)
    text_col = col("formatted")
    result_df = formatted_df.select(
        "conv_id",
        template.parse(text_col),
        extract_loss_text(text_col, col("loss_spans"), template),
    )
    assert [
        (list(map(tuple, turns)), loss_text)
        for _, turns, loss_text in sorted(result_df.collect())
    ] == [
        (turns, "".join(text for role, text in turns if role == "assistant"))
        for turns in conversations
    ]


def test_only_conflicting_content_is_escaped(spark):
    rows = [
        (1, 0, "user", "C:\\dir \\{x\\}: é"),
        (1, 1, "assistant", "a</turn>"),
        (1, 2, "user", "\\{open}"),
    ]
    (row,) = format_conversations(make_conversations(spark, rows)).collect()
    assert row.formatted.splitlines() == [
        "### user: C:\\dir \\{x\\}: é</turn>",
        "### assistant: a\\{close}</turn>",
        "### user: \\{brace}open}</turn>",
    ]
    assert [
        row.formatted.encode()[start : start + length]
        for start, length in row.loss_spans
    ] == [b"a\\{close}"]


def test_turn_order_is_deterministic_with_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_text(0, 100_000)
    ordered_turns = [
        (0, None, "x"),
        (0, "user", None),
        (0, "user", "a"),
        (1, "assistant", long_text),
        (1, "assistant", long_text),
    ]
    ordered_turns += [(None, "assistant", "😀")]
    digests_df = chat_digests(
        make_conversations(spark, [(None, *row) for row in ordered_turns[::-1]])
    )
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    loss_text = long_text + long_text + "😀"
    assert [row[:5] for row in digests_df.collect()] == [
        (None, 6, sha256(transcript), len(loss_text), sha256(loss_text))
    ]
    assert "Python" not in get_executed_plan(digests_df)


def test_empty_input_returns_no_conversations(spark):
    assert chat_digests(make_conversations(spark, [])).collect() == []


def test_ambiguous_template_raises_error(spark):
    with pytest.raises(SparkRuntimeException, match="overlap"):
        format_conversations(
            make_conversations(spark, [(1, 0, "user", "a")]),
            ChatTemplate("|", "|", "|"),
        ).collect()
