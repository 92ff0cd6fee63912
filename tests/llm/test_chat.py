"""All conversations here, including the turn injection attempts, are synthetic test data."""

import hashlib
import json
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.llm import chat_layouts, chat_template, queries
from halfstar.llm.chat_layouts import ForEach, Layout, Message, Turn
from halfstar.llm.chat_template import ChatTemplate
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import get_executed_plan, collect_sorted_rows

SAMPLE_TURNS = [("user", "Why?"), ("assistant", "So.")]
MESSAGES = [{"role": role, "content": text} for role, text in SAMPLE_TURNS]


def records(spark, values):
    texts = [
        value if value is None or isinstance(value, str) else json.dumps(value)
        for value in values
    ]
    columns = [pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.string())]
    return spark.createDataFrame(pa.table(columns, names=["conv_id", "record"]))


def as_messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def convert_to_turns(df, *layouts):
    rows = chat_layouts.add_canonical_turns(df, *layouts).orderBy("conv_id").collect()
    return [(row.layout, row.turns and list(map(tuple, row.turns))) for row in rows]


def test_all_layouts_produce_same_canonical_turns(spark):
    parts = [
        {"type": "text", "text": "S"},
        {"type": "image", "url": "x"},
        {"text": "o."},
    ]
    gpt_reply = {"from": "gpt", "value": "So."}
    model_reply = {"role": "model", "parts": parts}
    cases = [
        ("messages", {"messages": MESSAGES, "prompt": "Why?", "meta": {"tags": [1.5]}}),
        (
            "messages",
            {"messages": [MESSAGES[0], {"content": parts, "role": "assistant"}]},
        ),
        (
            "speakers",
            {"conversations": [{"from": "human", "value": "Why?"}, gpt_reply]},
        ),
        (
            "contents",
            {"contents": [{"role": "user", "parts": [{"text": "Why?"}]}, model_reply]},
        ),
        (
            "exchanges",
            {"dialog": {"exchanges": [{"user": "Why?", "assistant": "So."}]}},
        ),
        ("prompt_messages", {"prompt": MESSAGES[:1], "completion": MESSAGES[1:]}),
        ("prompt_completion", {"completion": "So.", "prompt": "Why?", "system": None}),
        ("prompt_response", {"prompt": "Why?", "response": "So.", "system": ""}),
        ("question_answer", {"question": "Why?", "answer": "So."}),
        (
            "instruction",
            {"instruction": "Why?", "input": "", "output": "So.", "history": []},
        ),
    ]
    actual = convert_to_turns(records(spark, [record for _, record in cases]))
    assert actual == [(layout, SAMPLE_TURNS) for layout, _ in cases]
    assert {layout for layout, _ in cases} == {
        layout.name for layout in chat_layouts.LAYOUTS
    }


def test_handles_optional_fields_nulls_and_unmapped_or_malformed_records(spark):
    history = [{"user": "Why?", "assistant": "So."}]
    base_record = {
        "system": "Be brief.",
        "history": history,
        "instruction": "Add",
        "input": "1 2",
    }
    final_turns = [("user", "Add\n\n1 2"), ("assistant", "3")]
    cases = [
        (
            base_record | {"output": 3},
            ("instruction", [("system", "Be brief."), *SAMPLE_TURNS, *final_turns]),
        ),
        (
            as_messages([(None, "x"), ("tool", None)]),
            ("messages", [("", "x"), ("tool", "")]),
        ),
        (
            {"messages": MESSAGES, "question": "Why?", "answer": "So."},
            ("unmapped", None),
        ),
        ({"prompt": {"nested": "Why?"}, "completion": "So."}, ("unmapped", None)),
        ({"dialog.exchanges": history}, ("unmapped", None)),
        *(
            (record, ("unmapped", None))
            for record in ({}, {"messages": []}, [1], "7", "null")
        ),
        *((record, ("malformed", None)) for record in (None, "", '{"prompt": ')),
    ]
    df = with_conflicting_columns(
        records(spark, [record for record, _ in cases]), "layout turns row"
    )
    assert convert_to_turns(df) == [expected for _, expected in cases]
    assert chat_template.format_records(df.limit(0)).count() == 0
    assert chat_template.format_records(df.union(df)).count() == 2 * len(cases)


def test_parses_history_and_system_prompt_variants_and_preserves_tool_calls(spark):
    base_record = {"instruction": "Add", "output": "3"}
    final_turns = [("user", "Add"), ("assistant", "3")]
    exchange = {"user": "Why?", "assistant": "So."}
    pair = ["Why?", "So."]
    parts = [{"type": "text", "text": "Be "}, {"type": "text", "text": "brief."}]
    tool_message = {
        "role": "assistant",
        "content": None,
        "tool_calls": [{"name": "add"}],
    }
    tool_messages = [
        tool_message,
        tool_message | {"content": "Wait."},
        MESSAGES[1] | {"tool_calls": []},
    ]
    tool_turns = [
        ("assistant", text)
        for text in ('{"name":"add"}', 'Wait.\n\n{"name":"add"}', "So.")
    ]
    cases = [
        *(
            (base_record | {"history": history}, SAMPLE_TURNS + final_turns)
            for history in ([exchange], [pair], MESSAGES)
        ),
        (
            {"prompt": "Add", "response": "3", "history": [pair] * 2},
            2 * SAMPLE_TURNS + final_turns,
        ),
        (base_record | {"history": ["edited", "approved"]}, final_turns),
        (base_record | {"history": [exchange, *MESSAGES]}, None),
        (
            {"system": parts, "messages": MESSAGES},
            [("system", "Be brief."), *SAMPLE_TURNS],
        ),
        ({"messages": tool_messages}, tool_turns),
    ]
    actual = convert_to_turns(records(spark, [record for record, _ in cases]))
    assert [turns for _, turns in actual] == [expected for _, expected in cases]
    with pytest.raises(ValueError, match="optional"):
        chat_layouts.OneOf([Turn("user", "prompt")])


def leaves(value, path=""):
    if isinstance(value, dict):
        children = (
            (child, f"{path}.{name}".lstrip(".")) for name, child in value.items()
        )
    elif isinstance(value, list):
        children = ((child, f"{path}[]") for child in value or [None])
    else:
        return {path}
    return set().union(*(leaves(*args) for args in children))


def test_field_paths_match_recursive_traversal(spark):
    rng = random.Random(0)

    def generate_value(depth):
        kind = rng.randrange(3) if depth else 0
        if kind == 1:
            return [generate_value(depth - 1)] * rng.randrange(3)
        if kind == 2:
            return {
                name: generate_value(depth - 1)
                for name in rng.sample(["a", "B_2", "ARRAY", "c"], 2)
            }
        return rng.choice([None, True, 7, 1.25, 1e300, "a: <b>"])

    values = [{"top": generate_value(6)} for _ in range(200)]
    paths = chat_layouts.extract_field_paths(F.parse_json("record"))
    actual = collect_sorted_rows(
        records(spark, [*values, {"a: `<b>": {"c": 1}}]).select("conv_id", paths)
    )
    expected = [*(sorted(leaves(value)) for value in values), ["`a: ``<b>`.c"]]
    assert [row[1] for row in actual] == expected


def test_schema_counts_report_field_paths_needed_for_new_layout(spark):
    log = {"log": [{"lines": [{"by": {"name": "me"}, "say": "Why?"}]}], "reply": "So."}
    df = records(spark, [log, log, {"messages": MESSAGES}])
    assert collect_sorted_rows(
        chat_layouts.count_records_by_schema(df).filter("layout = 'unmapped'")
    ) == [(["log[].lines[].by.name", "log[].lines[].say", "reply"], "unmapped", 2)]
    lines = ForEach(
        "log", [ForEach("lines", [Message("by.name", "say", {"me": "user"})])]
    )
    layout = Layout("log", [lines, Turn("assistant", "reply")])
    assert convert_to_turns(df, [layout]) == [("log", SAMPLE_TURNS)] * 2 + [
        ("unmapped", None)
    ]
    with pytest.raises(ValueError, match="both claim"):
        convert_to_turns(df, [layout, Layout("twin", layout.parts)])


@pytest.mark.parametrize(
    "template",
    [
        ChatTemplate(),
        ChatTemplate("[INST]", "[/INST]", "</s>", (), ["user"], learn_ends=True),
    ],
)
def test_formatting_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(0)
    fragments = [*template.controls, *EDGE_CASE_TEXTS[1:], "\\", "\\\\", "$1"]
    fragments += [
        part for control in template.controls for part in (control[0], control[1:])
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def random_turn():
        return rng.choice(["user", "assistant", random_text()]), random_text()

    chats = [[random_turn() for _ in range(rng.randrange(1, 9))] for _ in range(300)]
    df = records(spark, map(as_messages, chats))
    formatted_df = chat_template.format_records(df, template=template).withColumns(
        {
            "parsed": template.parse(F.col("formatted")),
            "learned": template.texts_under(F.col("loss_spans"), F.col("formatted")),
        }
    )
    markers = {template.start, template.separator, template.end}
    for turns, row in zip(
        chats, formatted_df.orderBy("conv_id").collect(), strict=True
    ):
        suffix = template.end * template.learn_ends
        assert list(map(tuple, row.parsed)) == turns
        assert row.learned == [
            text + suffix for role, text in turns if role in template.learned
        ]
        for control in template.controls:
            assert row.formatted.count(control) == len(turns) * (control in markers)
        for start, length, byte_start, byte_length in row.loss_spans:
            span_bytes = row.formatted.encode()[byte_start : byte_start + byte_length]
            assert row.formatted[start : start + length] == span_bytes.decode()


def test_default_template_escapes_only_control_strings(spark):
    df = records(
        spark, [as_messages([("user", r"a\n <b> [1]"), ("assistant", r"</s><\/s>")])]
    )
    row = chat_template.format_records(df).first()
    assert row.formatted == (
        r"<|im_start|>user<|im_sep|>a\n <b> [1]<|im_end|>"
        r"<|im_start|>assistant<|im_sep|><\/s><\\/s><|im_end|>"
    )
    assert list(map(tuple, row.loss_spans)) == [(78, 11, 78, 11)]


@pytest.mark.parametrize("reserved", ["<<SYS>>", "<|im_end|>!", "#", "{\\}"])
def test_rejects_control_strings_that_could_overlap(reserved):
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(reserved=[reserved])


def test_collect_turns_uses_deterministic_order(spark):
    rows = [
        (1, None, "user", "end"),
        (1, 2, "b", None),
        (1, 2, None, "a"),
        *[(1, 0, "c", "d")] * 2,
    ]
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    [(_, turns)] = chat_template.collect_turns(
        with_conflicting_columns(df, "turns said")
    ).collect()
    assert list(map(tuple, turns)) == [("c", "d")] * 2 + [
        ("", "a"),
        ("b", ""),
        ("user", "end"),
    ]


def test_digests_handle_long_texts_and_many_turns_without_shuffle_or_python_udfs(spark):
    chats = [
        [("assistant", generate_text(1, 300_000) + "é</s>")],
        SAMPLE_TURNS * 20_000,
        [("user", "")],
    ]
    digests_df = queries.chat_digests(records(spark, [*map(as_messages, chats), None]))
    *valid_rows, malformed_row = collect_sorted_rows(digests_df)
    for turns, row in zip(chats, valid_rows, strict=True):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        assert row[1:5] == (len(turns), hashes[0], len(assistant_text), hashes[1])
    assert malformed_row == (3, *[None] * 5)
    assert not any(
        operator in get_executed_plan(digests_df)
        for operator in ("Exchange", "Python", "InArrow")
    )
