"""Test linking, ordering and validating tool calls. All chat turns here are synthetic."""

import json
import random
import time

import pytest
from pyspark.sql import functions as F

from hindscore.llm.json_schema import parse_strict_json, prepare_schema, schema_errors
from hindscore.llm.tool_calls import CALLS_SCHEMA, format_conversations
from tests.llm import plain_tool_calls
from tests.llm.corpus import create_df, with_conflicting_columns
from tests.support import collect_sorted_tuples

MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {CALLS_SCHEMA}, tool_call_id string"
TOOL_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", 0]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["at"]},
        },
    },
}


@pytest.fixture(scope="module")
def tools(spark):
    rows = [
        ("weather", json.dumps(TOOL_SCHEMA)),
        ("any", None),
        ("any", None),
        ("broken", "{"),
        (None, "{}"),
    ]
    return spark.createDataFrame(rows, "name string, parameters string")


def make_tool_call(call_id, *depends_on, name="any", arguments=None):
    return call_id, name, arguments, list(depends_on)


def make_tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def result(conv_id, turn, call_id):
    return conv_id, turn, "tool", f"result at {turn}", None, call_id


def events_by_conversation(spark, tools, rows, **options):
    formatted_df = format_conversations(
        with_conflicting_columns(spark.createDataFrame(rows, MESSAGE_SCHEMA)),
        tools,
        **options,
    )
    events = {}
    for conv_id, text in (
        formatted_df.orderBy("first_turn", "piece").select("conv_id", "json").collect()
    ):
        assert text == json.dumps(
            json.loads(text), sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        events.setdefault(conv_id, []).append(json.loads(text)["messages"])
    return events


def test_validates_nested_arguments_against_schema(spark):
    cases = {
        '{"city": "Oslo", "days": 7.0, "unit": 0, "stops": [{"at": null}]}': [],
        '{"city": "Oslo", "days": null}': [],
        '{"days": 0}': ["minimum:$.days", "required:$.city"],
        '{"city": 5, "days": 1.5}': ["type:$.city", "type:$.days"],
        '{"city": "O", "days": "3", "unit": "0"}': [
            "enum:$.unit",
            "minLength:$.city",
            "type:$.days",
        ],
        '{"city": "Bergen", "days": 8, "x": 1}': [
            "maxLength:$.city",
            "maximum:$.days",
            "unexpected:$.x",
        ],
        '{"city": "Oslo", "stops": [{}, 1]}': [
            "required:$.stops[0].at",
            "type:$.stops[1]",
        ],
        '{"city": "Oslo", "stops": [{"at": 1}, {"at": 2}, {"at": 3}]}': [
            "maxItems:$.stops"
        ],
        '{"city": true, "stops": {}}': ["type:$.city", "type:$.stops"],
        "[1]": ["type:$"],
        "null": ["type:$"],
    }
    errors = schema_errors(
        parse_strict_json(F.col("text")), prepare_schema(F.lit(json.dumps(TOOL_SCHEMA)))
    )
    assert collect_sorted_tuples(
        create_df(spark, list(enumerate(cases))).select("doc_id", errors)
    ) == list(enumerate(cases.values()))


def collect_validation_errors(spark, cases):
    rows = [
        (i, json.dumps(schema), json.dumps(value))
        for i, (schema, value) in enumerate(cases)
    ]
    errors = schema_errors(
        parse_strict_json(F.col("value")), prepare_schema(F.col("schema"))
    )
    validated_df = spark.createDataFrame(
        rows, "at int, schema string, value string"
    ).withColumn("errors", errors)
    return [
        row_errors
        for _, row_errors in collect_sorted_tuples(validated_df, "at", "errors")
    ]


def test_flags_unsupported_keywords_even_when_any_of_is_satisfied(spark):
    cases = {
        "multipleOf": {"anyOf": [True, {"multipleOf": 2}]},
        "patternProperties": {
            "patternProperties": {},
            "title": "t",
            "x-note": 1,
            "format": "date",
        },
        "pattern": {"pattern": "(unclosed"},
        "items": {"items": [{}]},
        "exclusiveMinimum": {"exclusiveMinimum": True},
    }
    ref_schemas = [
        {"$ref": "#/nowhere"},
        {"$ref": "other.json"},
        {"anyOf": [{"$ref": "#"}, {"$ref": "#"}]},
    ]
    errors = collect_validation_errors(
        spark, [(schema, "text") for schema in [*cases.values(), *ref_schemas]]
    )
    assert errors == [
        [f"unsupported_keyword:{name}"] for name in [*cases, *["$ref"] * 3]
    ]


def test_random_schemas_with_combinators_and_recursion_match_reference_validator(spark):
    rng = random.Random(0)
    cases = [
        (plain_tool_calls.random_schema(rng), plain_tool_calls.random_value(rng))
        for _ in range(3000)
    ]
    recursive_schema = {
        "anyOf": [{"const": 1}, {"type": "array", "items": {"$ref": "#"}}]
    }
    cases += [
        (recursive_schema, json.loads("[" * 40 + leaf + "]" * 40)) for leaf in "12"
    ]
    expected = [
        plain_tool_calls.find_schema_violations(schema, value, schema)
        for schema, value in cases
    ]
    assert collect_validation_errors(spark, cases) == expected
    assert (
        len({error.partition(":")[0] for errors in expected for error in errors}) == 20
    )


def test_random_traces_match_reference_formatter(spark, tools):
    rng = random.Random(1)
    rows = []
    ids = [*"abcdefgh", None]
    names = ["weather", "any", "nope"]
    arguments = [None, "{", '{"city": "Oslo"}', '{"days": 9, "unit": "K"}']
    for conv_id in range(150):
        for turn in rng.sample(range(40), rng.randrange(1, 12)):
            calls = [
                (
                    rng.choice(ids),
                    rng.choice(names),
                    rng.choice(arguments),
                    rng.sample(ids[:-1], n),
                )
                for n in rng.choices([0, 0, 1, 2], k=rng.randrange(5))
            ]
            rows.append(
                rng.choice(
                    [
                        make_tool_call_message(conv_id, turn, *calls),
                        result(conv_id, turn, rng.choice(ids)),
                    ]
                )
            )
    for conv_id, (events,) in events_by_conversation(
        spark, tools, rows + rows[::3]
    ).items():
        messages = sorted(row[1:] for row in rows if row[0] == conv_id)
        assert events == plain_tool_calls.format_messages(
            messages, {"weather": TOOL_SCHEMA, "any": {}}
        )


def test_long_dependency_chain_is_sorted_within_time_limit(spark, tools):
    chain = [make_tool_call(f"c{n}", f"c{n + 1}") for n in range(1999)] + [
        make_tool_call("c1999")
    ]
    start = time.monotonic()
    (events,) = events_by_conversation(
        spark, tools, [make_tool_call_message(1, 1, *chain)]
    )[1]
    assert [event["id"] for event in events[1:]] == [
        call[0] for call in reversed(chain)
    ]
    assert time.monotonic() - start < 90


def test_strict_parser_accepts_only_a_single_complete_json_value(spark):
    texts = [
        '{"b": 1.50, "a": ["\\u00e9"]}',
        '{"a": 1} more',
        "1, 2",
        '{"a": 1, "a": 2}',
        "{",
        "",
        None,
    ]
    texts += ['{"a": 1}]', "[1]] more", '{"a": 1}, 0]', '"open']
    parsed = collect_sorted_tuples(
        create_df(spark, list(enumerate(texts))).select(
            "doc_id", F.to_json(parse_strict_json(F.col("text")))
        )
    )
    assert [text for _, text in parsed] == ['{"a":["é"],"b":1.5}'] + [None] * 10


def test_calls_follow_their_dependencies_and_results_follow_their_calls(spark, tools):
    rng, rows = random.Random(0), []
    for conv_id in range(20):
        ids = [f"c{n}" for n in range(12)]
        calls = [
            make_tool_call(call_id, *rng.sample(ids[:n], min(n, rng.randrange(3))))
            for n, call_id in enumerate(ids)
        ]
        rows += [
            make_tool_call_message(conv_id, 1, *rng.sample(calls[:8], 8)),
            make_tool_call_message(conv_id, 5, *rng.sample(calls[8:], 4)),
        ]
        rows += [result(conv_id, rng.randrange(9), call_id) for call_id in ids]
    for (events,) in events_by_conversation(spark, tools, rows + rows[:30]).values():
        completed_ids = set()
        tool_events = [event for event in events if event["role"] != "assistant"]
        assert len(events) == 26 and not any("errors" in event for event in events)
        for call_event, result_event in zip(tool_events[::2], tool_events[1::2]):
            assert (call_event["role"], result_event["role"], result_event["id"]) == (
                "tool_call",
                "tool",
                call_event["id"],
            )
            assert completed_ids.issuperset(call_event.get("depends_on", []))
            completed_ids.add(call_event["id"])


def test_reports_all_errors_without_dropping_events(spark, tools):
    invalid_calls = {
        1: [
            make_tool_call("a", name="weather", arguments='{ "days":9, "city":"Oslo" }')
        ],
        2: [
            make_tool_call("a", name="nope"),
            make_tool_call("b", name="broken"),
            make_tool_call("c", arguments="{oops"),
            None,
        ],
        3: [make_tool_call("a", "b"), make_tool_call("b", "a"), make_tool_call("c")],
        4: [make_tool_call("a", "never"), make_tool_call("b", "later")],
        5: [make_tool_call("a"), make_tool_call("a"), make_tool_call(None)],
    }
    rows = [
        make_tool_call_message(conv_id, 1, *calls)
        for conv_id, calls in invalid_calls.items()
    ] + [make_tool_call_message(4, 3, make_tool_call("later"))]
    rows += [
        result(conv_id, 2, call[0])
        for conv_id, calls in invalid_calls.items()
        for call in calls
        if call
    ]
    rows += [
        result(1, 3, "a"),
        result(1, 4, "stray"),
        (None,) * 6,
        (None, 0, "user", "é" * 300_000, [], None),
    ]
    events = events_by_conversation(spark, tools, rows)
    errors = {
        conv_id: [
            (event.get("id"), *event["errors"])
            for event in events[conv_id][0]
            if "errors" in event
        ]
        for conv_id in events
    }
    assert errors == {
        1: [("a", "maximum:$.days"), ("a", "repeated_result"), ("stray", "no_call")],
        2: [
            ("a", "unknown_tool"),
            ("b", "malformed_schema"),
            ("c", "malformed_arguments"),
        ],
        3: [("a", "dependency_cycle"), ("b", "dependency_cycle")],
        4: [
            ("a", "unmet_dependency"),
            ("b", "unmet_dependency"),
            ("later", "no_result"),
        ],
        5: [("a", "repeated_id"), (None, "missing_id", "no_result"), (None, "no_call")],
        None: [],
    }
    assert events[1][0][1]["arguments"] == {"city": "Oslo", "days": 9}
    assert events[None] == [[{}], [{"content": "é" * 300_000, "role": "user"}]]


def test_duplicate_dependencies_do_not_mask_unmet_dependency(spark, tools):
    rows = [
        make_tool_call_message(1, 1, make_tool_call("a")),
        make_tool_call_message(
            1, 2, make_tool_call("b", "a", "a"), make_tool_call("c", "a", "a", "never")
        ),
    ]
    rows += [result(1, 3, call_id) for call_id in "abc"]
    (events,) = events_by_conversation(spark, tools, rows * 3)[1]
    assert [
        (event["id"], event["errors"]) for event in events if "errors" in event
    ] == [("c", ["unmet_dependency"])]


def test_splits_long_conversations_into_bounded_ordered_parts_even_with_tied_turns(
    spark, tools
):
    rows = [(1, n, "user", f"{n}", None, None) for n in range(100)]
    rows += [(2, n // 150, "user", f"{n}", None, None) for n in range(300)]
    events = events_by_conversation(spark, tools, rows, turns_per_part=16)
    long_order, tied_order = (
        [int(event["content"]) for part in events[conv_id] for event in part]
        for conv_id in (1, 2)
    )
    assert long_order == list(range(100)) and sorted(tied_order[:150]) + sorted(
        tied_order[150:]
    ) == list(range(300))
    assert max(len(part) for parts in events.values() for part in parts) <= 24


def test_formats_plain_chats_and_empty_tables_without_tool_columns_or_python_udfs(
    spark, tools, sample
):
    chats_df = spark.read.parquet(f"{sample}/conversations.parquet")
    empty_tools_df = tools.limit(0)
    formatted_df = format_conversations(chats_df, empty_tools_df)
    assert formatted_df.agg(F.sum("n_messages"), F.sum("n_calls")).first() == (
        chats_df.distinct().count(),
        0,
    )
    assert not any(
        node in formatted_df._jdf.queryExecution().executedPlan().toString()
        for node in ("Python", "Arrow")
    )
    assert format_conversations(chats_df.limit(0), tools).count() == 0
