"""Tests for chat normalization and formatting. All records and turns are synthetic."""

import json
import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col, from_json, struct, to_variant_object

from claimcohorts.llm import chat_layouts, queries
from claimcohorts.llm.chat_layouts import (
    LAYOUTS,
    TURN_BYTES,
    ChatLayout,
    FixedRoleTurn,
    normalize_turns,
    aggregate_turns,
)
from claimcohorts.llm.chat_template import (
    ChatTemplate,
    format_chats,
    parse_turns,
    extract_loss_text,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_duckdb,
    assert_no_udf_or_shuffle,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_data_folder, create_df

EXPECTED_TURNS = [("user", "Q"), ("assistant", "A")]
MESSAGES = [
    {"role": "user", "content": "Q"},
    {"content": "A", "role": "assistant", "n": 1},
]
RECORDS = [
    ({"messages": MESSAGES}, "messages", EXPECTED_TURNS),
    (
        {"system": "S", "messages": [{"role": None, "content": None}]},
        "messages",
        [("system", "S"), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        EXPECTED_TURNS,
    ),
    (
        {"dialog": {"turns": [{"author": {"role": "bot"}, "body": {"text": "A"}}]}},
        "nested_dialog",
        EXPECTED_TURNS[1:],
    ),
    (
        {"instruction": "Q", "input": "I", "output": "A"},
        "instruction_output",
        [("user", "Q\n\nI"), EXPECTED_TURNS[1]],
    ),
    (
        {"output": "A", "input": "", "instruction": "Q"},
        "instruction_output",
        EXPECTED_TURNS,
    ),
    (
        {"instruction": "Q", "response": "A", "meta": {"tags": [[1], {"prompt": 2}]}},
        "instruction_response",
        EXPECTED_TURNS,
    ),
    (
        {"prompt": "Q", "completion": "A", "system": None},
        "prompt_completion",
        EXPECTED_TURNS,
    ),
    ({"prompt": "Q", "response": "A"}, "prompt_response", EXPECTED_TURNS),
    (
        {"question": "Q", "answer": 42},
        "question_answer",
        [EXPECTED_TURNS[0], ("assistant", "42")],
    ),
    ({"prompt": "Q", "messages": MESSAGES}, "messages", EXPECTED_TURNS),
    (
        {"prompt": "Q", "completion": "A", "input": "I"},
        "prompt_completion",
        [("user", "Q\n\nI"), EXPECTED_TURNS[1]],
    ),
    (
        {
            "messages": [
                {"role": "human", "content": "Q"},
                {"role": "model", "content": "A"},
            ]
        },
        "messages",
        EXPECTED_TURNS,
    ),
    (
        {"turns": [{"role": "model", "text": "A"}], "answer": "A"},
        "canonical",
        [("model", "A")],
    ),
    ({"messages": [{"speaker": "user", "content": "Q"}]}, None, None),
    ({"prompt": "Q", "completion": "A", "response": "B"}, None, None),
    ({"messages": []}, None, None),
    ({}, None, None),
    ([1, 2], None, None),
]
CHAT_TEMPLATE = ChatTemplate(
    "<|im_start|>",
    "<|im_sep|>",
    "<|im_end|>\n",
    ("<|im_start|>", "<|im_sep|>", "<|im_end|>"),
)


def create_chats_df(spark, conversations):
    message_lists = (
        [{"role": role, "content": text} for role, text in turns]
        for turns in conversations
    )
    rows = [
        (i, json.dumps({"messages": messages}))
        for i, messages in enumerate(message_lists)
    ]
    return normalize_turns(create_df(spark, "id int, record string", rows))


def unescape_entities(text):
    return re.sub(r"&#(\d+);", lambda entity: chr(int(entity[1])), text)


def test_detects_layout_from_field_paths(spark):
    cases = [(json.dumps(record), *expected) for record, *expected in RECORDS * 2]
    cases += [(text, None, None) for text in (None, "", "{broken", "null")]
    records = with_conflicting_columns(
        create_df(spark, "record string", [case[:1] for case in cases]),
        "turns",
        "layout",
        "step",
    )
    normalized_df = normalize_turns(records)
    assert_rows(normalized_df.select("record", "layout", "turns"), cases)
    assert_no_udf_or_shuffle(format_chats(normalized_df))


def test_supports_custom_layouts_and_rejects_duplicates(spark):
    records = create_df(
        spark,
        "raw string",
        [('{"pair": {"ask": "Q", "reply": "A"}, "votes": [{"up": 1}]}',)],
    )
    assert normalize_turns(records, "raw").first().field_paths == [
        "pair.ask",
        "pair.reply",
        "votes[].up",
    ]
    pair_layout = ChatLayout(
        "pair",
        (
            FixedRoleTurn("user", ("pair.ask",)),
            FixedRoleTurn("assistant", ("pair.reply",)),
        ),
    )
    assert (
        normalize_turns(records, "raw", [*LAYOUTS, pair_layout]).first().turns
        == EXPECTED_TURNS
    )
    with pytest.raises(ValueError, match="same field paths"):
        normalize_turns(records, "raw", [pair_layout, pair_layout])


def test_normalizes_struct_variant_and_map_columns_like_json(spark):
    json_df = create_df(
        spark, "json string", [(json.dumps({"messages": MESSAGES}),), (None,)]
    )
    struct_df = json_df.select(
        from_json(
            "json", "messages array<struct<role: string, content: string>>"
        ).alias("record")
    )
    for records in (
        struct_df,
        struct_df.select(to_variant_object("record").alias("record")),
    ):
        assert_rows(
            normalize_turns(records).select("layout", "turns"),
            [("messages", EXPECTED_TURNS), (None, None)],
        )
    assert (
        normalize_turns(
            spark.sql("SELECT map('prompt', 'Q', 'response', 'A') AS record")
        )
        .first()
        .turns
        == EXPECTED_TURNS
    )


def test_parses_large_json_and_reports_size_when_over_limit(spark, monkeypatch):
    record_expr = """'{"prompt": "Q", "response": "' || repeat('long text ', 2100000 + int(id)) || '"}' AS record"""
    records = spark.range(0, 1, 1, 1).selectExpr(record_expr)
    assert (
        normalize_turns(records).selectExpr("length(turns[1].text)").first()[0]
        == 21_000_000
    )
    monkeypatch.setattr(chat_layouts, "MAX_VARIANT_BYTES", 10**6)
    with pytest.raises(Exception, match="a record of 21000031 bytes is too large"):
        normalize_turns(records).select("layout").collect()


def test_loss_spans_include_model_role(spark):
    row = format_chats(
        create_chats_df(spark, [[("user", "Q"), ("model", "A")]])
    ).first()
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["A"]


def gather_chat_records(turns_df, **options):
    return aggregate_turns(turns_df, **options).withColumn("record", struct("turns"))


def test_digests_match_python_reference_including_split_conversations(spark):
    texts = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]", "&#60;s>"]
    conversations = {
        None: [("user", "Q")],
        1: [(["user", "assistant"][n % 2], text) for n, text in enumerate(texts * 2)],
    }
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        loss_text = "".join(text or "" for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    records = gather_chat_records(
        create_df(spark, "conv_id bigint, turn int, role string, text string", rows),
        part_bytes=500,
    )
    assert_rows(queries.chat_digests(records).drop("formatted_chars"), expected)


def test_sample_digests_match_duckdb(spark):
    digests = queries.chat_digests(
        gather_chat_records(
            queries.read_table(spark, get_data_folder("sf0.01"), "conversations")
        )
    )
    assert_matches_duckdb(
        digests, get_data_folder("sf0.01"), queries.read_query_sql("chat_digests")
    )


def test_format_chats_produces_expected_text_and_loss_spans(spark):
    row = format_chats(
        create_chats_df(spark, [[("user", "é</s>"), ("assistant", "a&b")]])
    ).first()
    assert (
        row.formatted
        == "<s>[INST]user[/INST]é&#60;/s></s><s>[INST]assistant[/INST]a&#38;b</s>"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["a&#38;b"]


@pytest.mark.parametrize("template", [ChatTemplate(), CHAT_TEMPLATE])
def test_turns_round_trip_without_control_token_injection(spark, template):
    rng = Random(4)
    fragments = [
        *template.controls,
        *"<>[]/&#;s|\n😀",
        "&#60;",
        "&#38;",
        "&#91;INST]",
        "INST",
        "</",
        "s>",
        "",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    roles = [
        "user",
        "assistant",
        "assistant",
        *(generate_adversarial_text() for _ in range(3)),
    ]
    conversations = [
        [(rng.choice(roles), generate_adversarial_text()) for _ in range(n)]
        for n in [*range(1, 9)] * 25 + [1500]
    ]
    conversations.append(
        [("assistant", text or "") for text in (*EDGE_CASE_TEXTS, "long " * 200_000)]
    )
    formatted_df = format_chats(
        with_conflicting_columns(
            create_chats_df(spark, conversations), "formatted", "written"
        ),
        template,
    )
    text_col = col("formatted")
    spans_col = col("loss_byte_spans")
    result_df = formatted_df.select(
        "id",
        text_col,
        "loss_spans",
        parse_turns(text_col, template),
        extract_loss_text(text_col, spans_col, template),
    )
    for (_, formatted_text, loss_spans, turns, loss_text), original in zip(
        sorted(result_df.collect()), conversations, strict=True
    ):
        assert turns == original
        assert loss_text == "".join(
            unescape_entities(formatted_text[start:end]) for start, end in loss_spans
        )
        assert loss_text == "".join(
            content for role, content in original if role == "assistant"
        )
        assert all(
            formatted_text.count(token) == len(original) for token in template.controls
        )


def test_handles_missing_turns_and_empty_input(spark):
    turn_exprs = [
        "NULL",
        "array()",
        "array(NULL, named_struct('role', 'assistant', 'text', string(NULL)))",
    ]
    df = spark.sql(" UNION ALL ".join(f"SELECT {expr} AS turns" for expr in turn_exprs))
    expected = [
        (None, None),
        ("", []),
        ("<s>[INST][/INST]</s><s>[INST]assistant[/INST]</s>", [(45, 45)]),
    ]
    assert_rows(format_chats(df).select("formatted", "loss_spans"), expected)
    assert format_chats(create_chats_df(spark, [])).collect() == []


def test_aggregates_turns_in_deterministic_order(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
    ]
    turns_df = create_df(
        spark,
        "conv_id bigint, turn bigint, role string, text string",
        [*rows, (None, 0, "user", "x")],
    )
    expected_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "z"),
    ]
    aggregated_df = aggregate_turns(
        with_conflicting_columns(turns_df, "turns", "number", "part", "key")
    )
    assert_rows(
        aggregated_df, [(1, 0, True, expected_turns), (None, 0, True, [("user", "x")])]
    )
    assert aggregate_turns(turns_df.limit(0)).collect() == []


def test_splits_long_conversations_into_bounded_parts_without_data_loss(spark_at_scale):
    rows = [
        (conv_id, n // 3, *EXPECTED_TURNS[n % 2])
        for conv_id in (1, None)
        for n in range(400)
    ]
    rows += [
        (1, 7, "user", "é" * 2000),
        *[(2, None, None, None)] * 100,
        (3, 0, "user", "short"),
    ]
    turns_df = create_df(
        spark_at_scale, "conv_id bigint, turn bigint, role string, text string", rows
    ).repartition(3)
    parts = (
        format_chats(aggregate_turns(turns_df, part_bytes=500))
        .orderBy("part")
        .collect()
    )
    assert max(len(part.turns) for part in parts) <= 500 // TURN_BYTES + 1
    assert [part.conv_id for part in parts if part.is_whole] == [3]
    reassembled = [
        (conv_id, "".join(part.formatted for part in parts if part.conv_id == conv_id))
        for conv_id in (1, 2, 3, None)
    ]
    assert_rows(
        format_chats(aggregate_turns(turns_df)).select("conv_id", "formatted"),
        reassembled,
    )


@pytest.mark.parametrize(
    "options",
    [{"turn_end": "\n"}, {"turn_end": "<>a<", "controls": ("<s>", "[/INST]", "<>a<")}],
)
def test_rejects_template_vulnerable_to_injection(options):
    with pytest.raises(ValueError):
        ChatTemplate(**options)


def test_concatenates_text_blocks_and_supports_mixed_content_types(spark):
    blocks = [
        {"type": "text", "text": "look"},
        {"type": "image", "url": "a.png"},
        {"type": "text", "text": "here"},
    ]
    user_message = {"role": "user", "content": blocks}
    assistant_message = {"role": "assistant", "content": "a cat"}
    chats = [
        [user_message],
        [user_message, assistant_message],
        [user_message, {"role": "assistant", "content": []}],
        [assistant_message],
    ]
    records = create_df(
        spark,
        "n bigint, record string",
        enumerate(json.dumps({"messages": chat}) for chat in chats),
    )
    assert normalize_turns(records).orderBy("n").select(
        "layout", "turns"
    ).collect() == [
        ("message_blocks", [("user", "look\nhere")]),
        ("message_blocks", [("user", "look\nhere"), ("assistant", "a cat")]),
        ("message_blocks", [("user", "look\nhere"), ("assistant", "")]),
        ("messages", [("assistant", "a cat")]),
    ]
