"""Tests for chat layouts, the chat template and the loss mask. All conversations are synthetic."""

import json
from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from forecourt.llm import queries
from forecourt.llm.chat import (
    ESCAPE,
    DEFAULT_TEMPLATE,
    ChatTemplate,
    format_chats,
    messages_to_records,
)
from forecourt.llm.chat_layouts import LAYOUTS, Layout, TurnMapping, normalize_turns
from forecourt.sources.literals import create_literal_df
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    get_physical_plan,
    read_table,
    collect_tuples,
)

pytestmark = pytest.mark.concurrent

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
RECORDS_SCHEMA = "conv_id bigint, position bigint, record string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def expected_report(messages: list[tuple]) -> list[dict]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in messages:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    report = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hash_inputs = {"turns_sha256": transcript, "loss_sha256": loss_text}
        digests = {
            name: sha256(text.encode()).hexdigest()
            for name, text in hash_inputs.items()
        }
        report.append(
            {
                "conv_id": conv_id,
                "n_turns": len(turns),
                "loss_chars": len(loss_text),
                **digests,
            }
        )
    return report


def test_detects_layout_from_field_paths(spark):
    messages = [
        {"role": "user", "content": "Q"},
        {"content": "A", "role": "assistant", "weight": 1},
    ]
    multipart = [
        messages[0],
        {
            "role": "assistant",
            "content": [{"type": "text", "text": "A"}, {"text": "B"}],
        },
    ]
    cases = [
        ({"role": "tool", "text": None}, "message", [("tool", "")]),
        ({"messages": messages, "meta": {"prompt": "x"}}, "messages", EXCHANGE),
        (
            {"messages": multipart},
            "message_parts",
            [("user", "Q"), ("assistant", "A\n\nB")],
        ),
        (
            {
                "conversations": [
                    {"from": "human", "value": "Q"},
                    {"from": "gpt", "value": "A"},
                ]
            },
            "speakers",
            EXCHANGE,
        ),
        ({"completion": "A", "prompt": "Q", "id": 7}, "prompt_completion", EXCHANGE),
        (
            {"prompt": "Q", "response": "A", "system": "S"},
            "prompt_response",
            [("system", "S"), *EXCHANGE],
        ),
        (
            {"instruction": "Q", "input": "", "output": "A"},
            "instruction_output",
            EXCHANGE,
        ),
        (
            {"instruction": "Q", "input": "I", "output": 4},
            "instruction_output",
            [("user", "Q\n\nI"), ("assistant", "4")],
        ),
        ({"question": "Q", "answer": "A"}, "question_answer", EXCHANGE),
        ({"prompt": {"text": "Q"}, "completion": "A"}, None, None),
        ({"prompt": "Q"}, None, None),
        ([1, 2], None, None),
    ]
    texts = [*(json.dumps(record) for record, *_ in cases), "{broken", None]
    normalized = collect_dicts(
        normalize_turns(
            create_literal_df(
                spark, [(n, 0, text) for n, text in enumerate(texts)], RECORDS_SCHEMA
            )
        )
    )
    actual = [
        (
            row["layout"],
            row["turns"] and [tuple(turn.values()) for turn in row["turns"]],
        )
        for row in normalized
    ]
    assert actual == [*(tuple(case[1:]) for case in cases), (None, None), (None, None)]


def test_custom_layout_reads_nested_structs(spark):
    layout = Layout(
        "ticket",
        [
            TurnMapping(["ticket.asked"], "user"),
            TurnMapping(["body"], "assistant", each="ticket.replies"),
        ],
    )
    record_expr = "named_struct('ticket', named_struct('asked', 'Q', 'replies', array(named_struct('body', 'A'))))"
    records = spark.sql(f"SELECT 1 AS conv_id, 0 AS position, {record_expr} AS record")
    assert collect_tuples(
        format_chats(records, layouts=[*LAYOUTS, layout]), "text", "loss_spans"
    ) == [("<s>user<|sep|>Q</s><s>assistant<|sep|>A</s>", [{"start": 38, "end": 39}])]
    with pytest.raises(ValueError, match="same paths"):
        normalize_turns(records, [layout, layout])


def test_counts_unmapped_records_and_splits_long_conversations(spark):
    rows = [
        (1, pos, "?" if pos == 3 else json.dumps({"role": "user", "text": f"{pos}"}))
        for pos in range(4)
    ]
    chats = format_chats(
        create_literal_df(spark, rows, RECORDS_SCHEMA), positions_per_part=2
    )
    turn_texts = DEFAULT_TEMPLATE.parse(col("text")).text
    assert collect_tuples(chats, "part", turn_texts, "n_unmapped") == [
        (0, ["0", "1"], 0),
        (1, ["2"], 1),
    ]


def test_adversarial_messages_round_trip(spark):
    rng = Random(1)
    fragments = ["<s>", "</s>", "<|sep|>", "[INST]", "[/INST]", "<</SYS>>", ESCAPE]
    fragments += ["<", "/s>", "\n", "\\", "$1", "😀", "é"]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conv_ids = [None, *range(40)]
    turns = [None, *range(6)]
    roles = ["user", "assistant", "assistant", None]
    choices = (
        (
            conv_ids,
            turns,
            [*roles, generate_text()],
            [generate_text(), generate_text(), None],
        )
        for _ in range(300)
    )
    messages = [tuple(map(rng.choice, fields)) for fields in choices]
    messages += [
        *messages[:30],
        (50, 0, "user", "alone"),
        (51, 0, "assistant", "é" * 300_000),
    ]
    df = create_literal_df(spark, messages, MESSAGES_SCHEMA).withColumns(
        dict.fromkeys(["record", "position", "part"], lit("x"))
    )
    assert_rows_equal(
        queries.build_chat_report(df).drop("formatted_chars"), expected_report(messages)
    )
    rendered = "".join(
        text
        for (text,) in collect_tuples(format_chats(messages_to_records(df)), "text")
    )
    assert [rendered.count(token) for token in ("<s>", "</s>", "[INST]")] == [
        len(messages),
        len(messages),
        0,
    ]


def test_sample_report_uses_one_shuffle_and_no_python_udfs(spark, sample_folder):
    report = queries.build_chat_report(
        queries.read_table(spark, sample_folder, "conversations")
    )
    assert get_physical_plan(report).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(report)
    messages = [
        tuple(row.values()) for row in read_table(sample_folder, "conversations")
    ]
    assert_rows_equal(report.drop("formatted_chars"), expected_report(messages))


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_tuples(
            queries.build_chat_report(create_literal_df(spark, [], MESSAGES_SCHEMA))
        )
        == []
    )


@pytest.mark.parametrize(
    "markers", [("<", "::", "</s>"), ("<s>", "<s>", "</s>"), ("<s>", "\n\n", "</s>")]
)
def test_rejects_template_that_cannot_round_trip(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
