"""Test that formatted conversations parse back to the original turns. All turns are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from coachtally.llm.chat import ChatTemplate, format_conversations, masked_text
from coachtally.llm.queries import conversation_digests
from coachtally.sources.storage import materialize
from tests.llm.support import collect_by_id, uses_python_udf
from tests.support import session_settings

SCHEMA = "conv_id long, turn long, role string, text string"
CUSTOM_TEMPLATE = ChatTemplate("<|begin|>", "<|start|>", "<|sep|>", "«end»")


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_adversarial_content_round_trips(spark, template):
    rng = random.Random(0)
    fragments = [
        *vars(template).values(),
        *"&#;<[/>é😀\n",
        "&#91;",
        "&#60;",
        "&#38;",
        "INST]",
        "s>",
        "#38;",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(rng.randint(1, 5))
        ]
        for _ in range(400)
    ]
    rows = [
        (i, j, *turn) for i, chat in enumerate(chats) for j, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA), template)
    text = F.col("formatted")
    parsed = formatted.select(
        "conv_id",
        template.parse(text),
        masked_text(text, F.col("loss_spans"), template),
        text,
    )
    assert not uses_python_udf(parsed)
    for conv_id, turns, loss_text, rendered in parsed.collect():
        assert [tuple(turn) for turn in turns] == chats[conv_id]
        assert loss_text == "".join(
            text for role, text in chats[conv_id] if role == "assistant"
        )
        assert rendered.count(template.turn_end) == len(turns)


def test_escapes_only_conflicting_sequences(spark):
    texts = ["a & [b] <i>", "x & </s>", "&#60;"]
    turns = spark.createDataFrame(
        [(1, i, "user", text) for i, text in enumerate(texts)], SCHEMA
    )
    (row,) = format_conversations(turns).collect()
    bodies = ["a & [b] <i>", "x & &#60;/s>", "&#38;#60;"]
    assert row.formatted == "<s>" + "".join(
        f"[INST]user[/INST]{body}</s>" for body in bodies
    )
    assert (row.escaped_turns, row.loss_spans) == (2, [])


def test_parse_returns_null_for_malformed_input(spark):
    malformed = [
        "",
        "x<s>",
        "<s>[INST]a[/INST]b",
        "<s>[INST]a[/INST]b</s>c",
        "<s>[INST]a</s>b[/INST]",
        None,
    ]
    df = spark.createDataFrame([(text,) for text in malformed], "formatted string")
    assert {
        row[0] for row in df.select(ChatTemplate().parse(F.col("formatted"))).collect()
    } == {None}


def test_rejects_overlapping_control_strings():
    with pytest.raises(ValueError):
        ChatTemplate(role_open="<s>>")


def test_digests_handle_edge_cases_and_long_conversations(spark):
    edge_cases = [
        (None, "user", "last"),
        (1, "assistant", "é"),
        (1, "assistant", "é"),
        (0, None, None),
        (1, "assistant", "b"),
    ]
    long_chat = [(i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(3_000)]
    rows = (
        [(None, *row) for row in edge_cases]
        + [(2, *row) for row in long_chat]
        + [(3, 0, "assistant", "x" * 2_000_000)]
    )
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("part", F.lit("mine"))
    formatted = format_conversations(turns)
    assert formatted.filter("conv_id = 2").count() == 3
    actual = collect_by_id(conversation_digests(formatted), "conv_id")
    expected = {
        None: [
            ("", ""),
            ("assistant", "b"),
            ("assistant", "é"),
            ("assistant", "é"),
            ("user", "last"),
        ],
        2: [row[1:] for row in long_chat],
        3: [rows[-1][2:]],
    }
    for conv_id, chat in expected.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        loss_text = "".join(text for role, text in chat if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        assert actual[conv_id][1:5] == (
            len(chat),
            digests[0],
            len(loss_text),
            digests[1],
        )
    assert conversation_digests(format_conversations(turns.limit(0))).count() == 0


def test_multipart_conversation_digests_avoid_collect_list(spark):
    texts = [f"é {turn}" for turn in range(50)]
    rows = [
        (key, turn, "assistant", text)
        for key in range(20)
        for turn, text in enumerate(texts)
    ]
    parts = format_conversations(
        spark.createDataFrame(rows[::-1], SCHEMA), turns_per_part=4
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        digests = conversation_digests(materialize(parts, "test"))
        actual = [(row.n_turns, row.loss_sha256) for row in digests.collect()]
    assert actual == [(50, sha256("".join(texts).encode()).hexdigest())] * 20
    assert "collect_list" not in digests._jdf.queryExecution().executedPlan().toString()
