import json
import random

import pytest
from pyspark.sql import functions as F

from frostline.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    Messages,
    normalize_turns,
    collect_turns,
    profile_schemas,
)
from frostline.llm.chat_template import ChatTemplate
from frostline.llm.queries import compute_chat_digests
from tests.llm.support import by_id, sha256, table
from tests.support import plan_of, to_sorted_tuples

# All conversations in this file are synthetic.
EXPECTED_TURNS = [("user", "Hi"), ("assistant", "Hello")]
RECORD_CASES = [
    (
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"content": "Hello", "role": "assistant"},
            ]
        },
        EXPECTED_TURNS,
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ],
            "id": 3,
        },
        EXPECTED_TURNS,
    ),
    (
        {
            "system_instruction": {"parts": [{"text": "Be brief"}]},
            "contents": [
                {"role": "user", "parts": [{"text": "H"}, {"text": "i"}]},
                {"role": "model", "parts": []},
            ],
        },
        [("system", "Be brief"), ("user", "Hi"), ("assistant", "")],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": [{"text": "Hi"}, {"image": 1}]},
                {"role": "tool", "content": None},
            ]
        },
        [("user", "Hi"), ("tool", "")],
    ),
    (
        {"instruction": "Add", "input": "1 1", "output": 2},
        [("user", "Add\n\n1 1"), ("assistant", "2")],
    ),
    ({"instruction": "Hi", "context": "", "response": "Hello"}, EXPECTED_TURNS),
    (
        {"prompt": "Hi", "completion": "Hello", "system": "Greet", "m": {"a": [[1]]}},
        [("system", "Greet"), *EXPECTED_TURNS],
    ),
    ({"question": "Hi", "answer": None}, [("user", "Hi"), ("assistant", "")]),
    (
        {
            "prompt": "x",
            "completion": "y",
            "messages": [{"role": "user", "content": "Hi"}],
        },
        EXPECTED_TURNS[:1],
    ),
    ({"log": {"lines": [{"who": "bot", "said": "Hello"}]}}, None),
    ([1, 2], None),
]


def make_records_df(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts)), "conv_id long, record string"
    ).coalesce(2)


def to_role_text_pairs(turns):
    return turns and [(turn["role"], turn["text"]) for turn in turns]


def generate_adversarial_conversations():
    rng = random.Random(1)
    fragments = [
        "\\",
        "0",
        "1",
        "2",
        "4",
        "<turn>",
        "</turn>",
        "<",
        "/turn>",
        "\n",
        "<|endoftext|>",
        "😀",
        "### Assistant: ",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    short_chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(n_turns)
        ]
        for n_turns in [1, 2, 6] * 100
    ]
    return [
        *short_chats,
        [("assistant", random_text()) for _ in range(3000)],
        [("assistant", "é\\😀" * 200_000)] * 2,
    ]


def test_normalizes_known_layouts_and_returns_null_for_others(spark):
    records_df = make_records_df(
        spark,
        [json.dumps(record) for record, _ in RECORD_CASES] + ["{broken", "", None],
    )
    turns = [
        to_role_text_pairs(row["turns"])
        for _, row in sorted(by_id(normalize_turns(records_df), "conv_id").items())
    ]
    assert turns == [expected for _, expected in RECORD_CASES] + [None] * 3


def test_supports_custom_layout(spark):
    log_layout = Layout(
        "log",
        ("log.lines[].who",),
        (Messages("log.lines", "who", ("said",), {"bot": "assistant"}),),
    )
    row = normalize_turns(
        make_records_df(spark, [json.dumps(RECORD_CASES[-2][0])]),
        (*LAYOUTS, log_layout),
    ).first()
    assert (row.layout, to_role_text_pairs(row.turns)) == ("log", EXPECTED_TURNS[1:])


def test_schema_fingerprint_depends_only_on_json_paths(spark):
    texts = [
        '{"a": [{"b": 1}, {"c": 2}], "d": 1}',
        '{"d": null, "a": [{"c": "x", "b": true}]}',
        '{"a": {"b": 1}}',
    ]
    profile_df = profile_schemas(make_records_df(spark, texts))
    assert to_sorted_tuples(profile_df, "n_records", "paths") == [
        (1, ["a", "a.b"]),
        (2, ["a", "a[]", "a[].b", "a[].c", "d"]),
    ]
    assert profile_df.select("fingerprint").distinct().count() == 2


def test_collect_turns_orders_ties_and_nulls_deterministically(spark):
    rows = [
        (1, None, "user", "0"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 0, None, None),
        (None, 0, "x", "y"),
    ]
    turns_df = table(
        spark,
        "conversations",
        [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows * 2],
    )
    collected = by_id(collect_turns(turns_df.withColumn("turns", F.lit(1))), "conv_id")
    assert to_role_text_pairs(collected[1]["turns"])[::2] == [
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "0"),
    ]
    assert to_role_text_pairs(collected[None]["turns"]) == [("x", "y")] * 2


def test_render_returns_formatted_text_and_loss_mask(spark):
    turns = [("user", "a\\b"), ("assistant", "</turn>é"), (None, None)]
    schema = "parts int, turns array<struct<role string, text string>>"
    df = spark.createDataFrame([(0, turns), (1, []), (2, None)], schema)
    assert to_sorted_tuples(
        ChatTemplate().render(df.withColumn("formatted", F.lit(1))),
        "parts",
        "formatted",
        "loss_mask",
    ) == [
        (
            0,
            "<turn>user\na\\0b</turn>\n<turn>assistant\n\\2é</turn>\n<turn>\n</turn>\n",
            [(39, 42)],
        ),
        (1, "", []),
        (2, None, None),
    ]


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", "<|endoftext|>", ("<turn>",))],
)
def test_adversarial_and_long_conversations_round_trip(spark, template):
    conversations = generate_adversarial_conversations()
    texts = [
        json.dumps({"messages": [{"role": r, "content": t} for r, t in turns]})
        for turns in conversations
    ]
    digests = by_id(
        compute_chat_digests(make_records_df(spark, texts), template), "conv_id"
    )
    for conv_id, turns in enumerate(conversations):
        row = digests[conv_id]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        assert (row["n_turns"], row["turns_sha256"]) == (
            len(turns),
            sha256("".join(f"{r}\n{t}\n" for r, t in turns)),
        )
        assert (row["loss_chars"], row["loss_sha256"]) == (
            len(assistant_text),
            sha256(assistant_text),
        )


def test_large_text_is_not_truncated(spark):
    record_expr = "to_json(named_struct('prompt', 'Hi', 'completion', repeat('ab', int(11000000 + id)))) AS record"
    turns_df = normalize_turns(spark.range(1, numPartitions=1).selectExpr(record_expr))
    assert to_sorted_tuples(turns_df.selectExpr("length(turns[1].text)")) == [
        (22_000_000,)
    ]


def test_normalize_preserves_duplicates_and_handles_column_name_collisions(spark):
    records_df = make_records_df(spark, [json.dumps(RECORD_CASES[0][0])])
    records_df = records_df.union(records_df).withColumns(
        {name: F.lit("mine") for name in ("parsed", "layout", "fingerprint")}
    )
    assert (
        to_sorted_tuples(normalize_turns(records_df), "parsed", "layout")
        == [("mine", "messages")] * 2
    )


def test_digests_use_no_python_udfs_and_handle_empty_input(spark):
    digests_df = compute_chat_digests(
        spark.range(5)
        .selectExpr("id AS conv_id", "string(id) AS record")
        .where("conv_id > 9")
    )
    assert not any(
        keyword in plan_of(digests_df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )
    assert digests_df.collect() == []


def test_rejects_forgeable_turn_markers():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="###")
