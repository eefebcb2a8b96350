"""Tests for chat formatting. All records and chat turns are synthetic."""

import json
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fairway.llm import chat
from fairway.llm.chat import (
    CHATML_TEMPLATE,
    INSTRUCT_TEMPLATE,
    ChatLayout,
    ChatTemplate,
    TurnRule,
    normalize_turns,
    format_chats,
    parse_chats,
)
from tests.llm.conftest import with_clashing_columns
from tests.support import get_executed_plan

RECORDS_SCHEMA = "conv_id long, position long, record string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def create_turn_records_df(spark, rows):
    records = [
        (conv_id, turn, json.dumps({"role": role, "text": text}))
        for conv_id, turn, role, text in rows
    ]
    return spark.createDataFrame(records, RECORDS_SCHEMA)


def collect_canonical_turns(spark, records, layouts=chat.LAYOUTS):
    texts = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    df = spark.createDataFrame(zip(texts), "record string")
    return (
        df.select(normalize_turns(col("record"), layouts).alias("read"))
        .select("read.*")
        .collect()
    )


def test_detects_layout_from_fields_and_normalizes_turns(spark):
    messages = [
        {"role": "user", "content": "Q"},
        {"role": "assistant", "content": [{"type": "text", "text": "A"}]},
    ]
    cases = [
        ({"messages": messages, "id": 7}, "messages", EXCHANGE),
        (
            {"prompt": "ignored", "messages": messages, "system": "S"},
            "messages",
            [("system", "S"), *EXCHANGE],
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
        (
            {"instruction": "Q", "input": "", "output": "A", "system": None},
            "instruction",
            EXCHANGE,
        ),
        (
            '{"instruction": 1.50, "input": true}',
            "instruction",
            [("user", "1.50\n\ntrue"), ("assistant", "")],
        ),
        ({"prompt": "Q", "completion": "A"}, "prompt", EXCHANGE),
        (
            {"prompt": messages[:1], "completion": messages[1:]},
            "prompt messages",
            EXCHANGE,
        ),
        ({"question": "Q", "answer": "A"}, "question", EXCHANGE),
        (
            {"author": {"role": "tool"}, "content": {"parts": ["a", "b"]}},
            "authored turn",
            [("tool", "a\n\nb")],
        ),
        ({"role": "human", "text": "\ud800"}, "turn", [("human", "?")]),
        ({"role": None, "text": None}, "turn", [("", "")]),
        *(
            (record, None, [])
            for record in (
                {"title": "Q"},
                {},
                "[1]",
                '"role"',
                '{"role"',
                "",
                None,
                "[" * 200_000,
            )
        ),
    ]

    actual = collect_canonical_turns(spark, [record for record, _, _ in cases])

    assert [(row.layout, list(map(tuple, row.turns))) for row in actual] == [
        case[1:] for case in cases
    ]


def test_preserves_history_and_multipart_system_prompts(spark):
    contents = [
        {"role": "user", "parts": [{"text": "Q"}]},
        {"role": "model", "parts": [{"text": "A"}]},
    ]
    history = [("user", "q1"), ("assistant", ""), ("user", "q2"), ("assistant", "a2")]
    cases = [
        (
            {
                "instruction": "Q",
                "output": "A",
                "history": [["q1", None], ["q2", "a2"]],
            },
            [*history, *EXCHANGE],
        ),
        ({"prompt": "Q", "chosen": "A", "rejected": "B", "history": []}, EXCHANGE),
        (
            {"contents": contents, "system_instruction": {"parts": [{"text": "S"}]}},
            [("system", "S"), *EXCHANGE],
        ),
        (
            {"conversations": contents, "system": [{"type": "text", "text": "S"}]},
            [("system", "S"), *EXCHANGE],
        ),
    ]

    actual = collect_canonical_turns(spark, [record for record, _ in cases])

    assert [list(map(tuple, row.turns)) for row in actual] == [
        turns for _, turns in cases
    ]


def test_fingerprint_depends_on_nested_paths_not_values_or_order(spark):
    same_schema = [
        {"a": [{"b": 1}], "c": 2},
        {"c": None, "a": [{"b": "x"}, {"b": "y"}]},
    ]
    different_schemas = [
        {"a": {"b": 1}, "c": 2},
        {"a": [{"c": 1}], "b": 2},
        {"a": [{"b": 1}]},
    ]
    custom_layout = ChatLayout(
        "own", {"a[].b", "c"}, [TurnRule(["b"], "user", each="a[]")]
    )

    actual = collect_canonical_turns(
        spark, same_schema + different_schemas, [custom_layout]
    )

    assert (
        actual[0].fingerprint == actual[1].fingerprint
        and len({row.fingerprint for row in actual}) == 4
    )
    assert [[turn.text for turn in row.turns] for row in actual] == [
        ["1"],
        ["x", "y"],
        [],
        [],
        [],
    ]


def test_text_and_loss_mask_match_hand_computed_example(spark):
    rows = [
        (1, 2, "assistant", "é </s> \\n"),
        (1, 1, "user", "[INST]"),
        (1, 3, "tool", ""),
        (1, 4, "assistant", None),
    ]
    records = create_turn_records_df(spark, rows).union(
        spark.createDataFrame([(1, 0, "junk"), (2, 0, None)], RECORDS_SCHEMA)
    )

    first, second = format_chats(records).orderBy("conv_id").collect()

    assert (
        first.text
        == r"<s>[INST][\INST][/INST][REPLY]é <\/s> \n</s>[ROLE]tool[TEXT][/TEXT][REPLY]</s>"
    )
    assert (first.loss_spans, first.layouts, first.n_unread) == (
        [(30, 10), (74, 0)],
        ["turn"],
        1,
    )
    assert (second.text, second.loss_spans, second.n_unread) == ("<s>", [], 1)


@pytest.mark.parametrize(
    ("template", "part_bytes"),
    [(INSTRUCT_TEMPLATE, 10**7), (INSTRUCT_TEMPLATE, 400), (CHATML_TEMPLATE, 2_000)],
)
def test_format_parse_round_trip_preserves_turns(
    spark, chance, many_partitions, template, part_bytes
):
    fragments = [
        *template.marks,
        *(marker[1:] for marker in template.marks),
        "<",
        "[",
        "\\",
        "\\",
        "\n",
        "$1",
        "🚢",
        " ",
    ]

    def random_text():
        return "".join(chance.choices(fragments, k=chance.randrange(9)))

    roles = ["user", "assistant", "assistant", "system", None, "Assistant"]
    rows = [
        (
            chance.randrange(80),
            chance.randrange(9),
            chance.choice([*roles, random_text()]),
            random_text(),
        )
        for _ in range(700)
    ]
    rows += [(None, turn, "assistant", random_text()) for turn in (None, 1, None)] + [
        (99, 0, "assistant", "<s>" * 100_000)
    ]
    rows += [(5, 3, "assistant", "again")] * 350 + [(6, None, "user", None)]

    records = with_clashing_columns(create_turn_records_df(spark, rows)).withColumns(
        dict.fromkeys(["part", "id"], lit("x"))
    )
    parts = (
        parse_chats(format_chats(records, template, part_bytes=part_bytes), template)
        .orderBy("part")
        .collect()
    )

    rows.sort(
        key=lambda row: (
            row[1] is None,
            row[1],
            (row[2] or "").encode(),
            (row[3] or "").encode(),
        )
    )
    for conv_id in {row[0] for row in rows}:
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        expected = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert [tuple(turn) for part in conv_parts for turn in part.turns] == expected
        replies = [text for role, text in expected if role == "assistant"]
        assert "".join(part.loss_text for part in conv_parts) == "".join(replies)
        assert [part.text.count(template.begin) for part in conv_parts] == [1] + [0] * (
            len(conv_parts) - 1
        )
    assert max(len(part.turns) for part in parts) <= part_bytes / 20


def test_text_not_matching_template_parses_to_null(spark):
    texts = [
        "hello",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]b",
        None,
        "<s>[INST]a[/INST]",
    ]
    df = spark.createDataFrame(zip(texts), "text string").withColumn(
        "loss_spans", lit(None).cast("array<int>")
    )

    assert [row.turns for row in parse_chats(df).collect()] == [None] * 5 + [
        [("user", "a")]
    ]


@pytest.mark.parametrize(
    "marks",
    [("<a>", "<a>x"), ("<a>", ">b"), ("##", "<b>"), ("!", "<b>"), ("[r]", "<b>")],
)
def test_rejects_template_with_ambiguous_markers(marks):
    with pytest.raises(ValueError, match="mark"):
        ChatTemplate("<s>", {"user": marks}, ("[r]", "[t]", "[e]"))


def test_formats_sample_data_with_single_shuffle(spark, sample_dir):
    formatted_df = chat.chat_texts(spark, sample_dir)

    assert len(re.findall(r"\bExchange", get_executed_plan(formatted_df))) == 1
    assert formatted_df.agg(F.count("*"), F.sum("n_unread")).first() == (100, 0)


def test_loss_mask_is_correct_for_any_turn_count_per_record(spark):
    def make_turns(count):
        return [
            (("assistant", "user", "assistant")[i % 3], "é" * (i % 4))
            for i in range(count)
        ]

    counts = [*range(19), 2**16 + 1]
    conversations = (
        [{"role": role, "text": text} for role, text in make_turns(count)]
        for count in counts
    )
    records = [
        (len(messages), 0, json.dumps({"messages": messages}))
        for messages in conversations
    ]

    rows = (
        format_chats(spark.createDataFrame(records, RECORDS_SCHEMA), part_bytes=10**7)
        .orderBy("conv_id")
        .toArrow()
    )

    for count, row in zip(counts, rows.to_pylist(), strict=True):
        replies = list(re.finditer(r"\[REPLY\](é*)</s>", row["text"]))
        assert [reply[1] for reply in replies] == [
            text for role, text in make_turns(count) if role == "assistant"
        ]
        assert row["loss_spans"] == [
            {"start": reply.start(1), "length": len(reply[1])} for reply in replies
        ]
