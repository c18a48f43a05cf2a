"""Format tool-use conversations as canonical JSON using only built-in Spark functions.

Messages have ``conv_id``, ``turn``, ``role`` and ``text`` columns. A message that calls tools lists
them in ``tool_calls``, each with an ``id``, a ``name``, JSON ``arguments`` and the ids it ``depends_on``.
A tool result references its call in ``tool_call_id``. Both columns are optional. Tools have a
``name`` and a JSON Schema in ``parameters``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hindscore.functions.reuse import built_once
from hindscore.llm.joins import broadcast_if_small
from hindscore.llm.json_schema import parse_strict_json, prepare_schema, schema_errors
from hindscore.operators.frames import lookup_join, select_once
from hindscore.session import materialize

CALLS_SCHEMA = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)
TURNS_PER_PART = 256

# Sort key for events within a conversation: by message, then by step within the message.
_ORDER_COLUMNS = ["turn", "message", "step"]
_UNSCHEDULED_ROUND = (1 << 31) - 1


def _prepare_messages(messages: DataFrame) -> DataFrame:
    """Conform messages to the expected schema and add a ``message`` hash for tie-breaking and deduplication."""
    input_columns = {name.lower() for name in messages.columns}
    dtypes = {
        "turn": "long",
        "role": "string",
        "text": "string",
        "tool_calls": CALLS_SCHEMA,
        "tool_call_id": "string",
    }
    selected = messages.select(
        "conv_id", *(name for name in dtypes if name in input_columns)
    )
    schema = selected.select(
        "conv_id",
        *(F.lit(None).cast(dtype).alias(name) for name, dtype in dtypes.items()),
    ).schema
    return selected.to(schema).withColumn(
        "message", F.xxhash64(*dtypes, *(F.isnull(name) for name in dtypes))
    )


def _call_join_key(call_id: Column | str) -> Column:
    """Build the join key that links a call to its result and its dependent calls."""
    return F.when(
        F.isnotnull(call_id),
        F.to_json(F.array(F.col("conv_id").cast("string"), call_id)),
    ).alias("link")


def _dependency_indices(ids: Column, call: Column) -> Column:
    """Return the indices of a call's dependencies within its message's call ``ids``."""
    indices = F.sequence(F.lit(0), F.size(ids) - 1)
    dependencies = F.filter(
        indices, lambda i: F.array_contains(call["depends_on"], ids[i])
    )
    return F.when(F.size(call["depends_on"]) > 0, dependencies).otherwise(F.array())


def _topological_sort(deps: Column) -> Column:
    """Sort a message's calls with Kahn's algorithm, returning each call's ``round`` and original index ``at``.

    Each round schedules the calls with no pending dependencies, in their original order. Calls blocked by
    a cycle sort last. A round visits each call and dependency once, so a chain of n calls takes O(n^2) steps.
    """

    def schedule_round(rounds: Column, current_round: Column) -> Column:
        def assign_round(call_round: Column, i: Column) -> Column:
            is_ready = (call_round == _UNSCHEDULED_ROUND) & F.forall(
                deps[i], lambda dep: rounds[dep] < _UNSCHEDULED_ROUND
            )
            return F.when(is_ready, current_round).otherwise(call_round)

        should_continue = (current_round == 0) | F.array_contains(
            rounds, current_round - 1
        )
        return F.when(should_continue, F.transform(rounds, assign_round)).otherwise(
            rounds
        )

    rounds = F.aggregate(
        F.sequence(F.lit(0), F.size(deps) - 1),
        F.array_repeat(F.lit(_UNSCHEDULED_ROUND), F.size(deps)),
        schedule_round,
    )
    return F.sort_array(
        F.transform(
            rounds,
            lambda call_round, i: F.struct(call_round.alias("round"), i.alias("at")),
        )
    )


def _explode_calls(messages: DataFrame) -> DataFrame:
    """Explode messages into one row per call, listing cross-message dependency ids in ``awaits``.

    Calls get odd step numbers within their message, reserving the even steps for their results.
    """
    message_key = ["conv_id", "turn", "message"]
    with_calls = select_once(
        messages, *message_key, calls=F.array_compact("tool_calls")
    ).filter(F.size("calls") > 0)
    calls, ids = F.col("calls"), F.col("ids")
    with_calls = select_once(with_calls, *message_key, "calls", ids=calls["id"])
    with_calls = select_once(
        with_calls,
        *with_calls.columns,
        waits=F.transform(calls, lambda call: _dependency_indices(ids, call)),
    )

    def resolve_call(entry: Column) -> Column:
        call = calls[entry["at"]]
        local_deps = F.transform(F.col("waits")[entry["at"]], lambda i: ids[i])
        external_deps = F.array_except(call["depends_on"], local_deps).alias("awaits")
        return F.struct(
            (entry["round"] == _UNSCHEDULED_ROUND).alias("in_cycle"),
            external_deps,
            call.alias("call"),
        )

    ordered = select_once(
        with_calls,
        *message_key,
        ordered=F.transform(_topological_sort(F.col("waits")), resolve_call),
    )
    exploded = ordered.select(
        *message_key, F.posexplode_outer("ordered").alias("rank", "entry")
    )
    return exploded.select(
        *message_key,
        (2 * F.col("rank") + 1).alias("step"),
        "entry.in_cycle",
        "entry.awaits",
        "entry.call.*",
        _call_join_key("entry.call.id"),
    )


def _error_flags(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _to_events(df: DataFrame, kind: str, errors: Column, **fields: Column) -> DataFrame:
    """Convert rows to events, serializing ``fields`` and any errors as JSON with sorted keys. Null fields are omitted."""
    df = select_once(df, *df.columns, errors=errors)
    fields["errors"] = F.when(F.size("errors") > 0, F.col("errors"))
    content = F.struct(*(value.alias(name) for name, value in sorted(fields.items())))
    event_json = F.to_json(content, {"ignoreNullFields": "true"}).alias("json")
    return df.select(
        "conv_id", *_ORDER_COLUMNS, F.lit(kind).alias("kind"), "errors", event_json
    )


def _with_dependencies_met(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_met``, the number of ids in a call's ``awaits`` that were called in an earlier message."""
    call_key = F.struct("conv_id", *_ORDER_COLUMNS).alias("own")
    deps = calls.select(
        call_key, "conv_id", F.explode("awaits").alias("needed")
    ).select("own", _call_join_key("needed"))
    is_earlier = F.struct("called.turn", "called.message") < F.struct(
        "own.turn", "own.message"
    )
    met_deps = materialize(deps.distinct()).join(links, "link").filter(is_earlier)
    counts = materialize(met_deps.groupBy("own").agg(F.count("*").alias("n_met")))
    return calls.select("*", call_key).join(counts, "own", "left").fillna({"n_met": 0})


@built_once
def _argument_errors() -> Column:
    return schema_errors(F.col("value"), F.col("schema"))


def _call_events(calls: DataFrame, links: DataFrame, tools: DataFrame) -> DataFrame:
    # Only invalid links affect a call's errors. When there are few of them, the join avoids shuffling the calls.
    invalid_links = materialize(links.filter("n_calls > 1 OR answered IS NULL"))
    unique_tools = tools.groupBy("name").agg(
        F.coalesce(F.max("parameters"), F.lit("{}")).alias("parameters")
    )
    schemas = unique_tools.select(
        "name",
        prepare_schema(F.col("parameters")).alias("schema"),
        F.lit(True).alias("is_known"),
    )
    calls = lookup_join(
        _with_dependencies_met(calls, links).join(invalid_links, "link", "left"),
        schemas,
        ["name"],
        "left",
    )
    calls = select_once(
        calls,
        *calls.columns,
        value=parse_strict_json(F.coalesce("arguments", F.lit("{}"))),
    )
    errors = _error_flags(
        missing_id=F.isnull("id"),
        repeated_id=F.col("called") != F.struct(*_ORDER_COLUMNS),
        no_result=F.isnull("id") | (F.isnotnull("called") & F.isnull("answered")),
        dependency_cycle=F.col("in_cycle"),
        unmet_dependency=F.col("n_met") < F.array_size("awaits"),
        unknown_tool=F.isnull("is_known"),
        malformed_schema=F.col("is_known") & F.isnull("schema"),
        malformed_arguments=F.isnull("value"),
    )
    can_validate = F.isnotnull("value") & F.isnotnull("schema")
    return _to_events(
        calls,
        "call",
        F.when(can_validate, F.concat(errors, _argument_errors())).otherwise(errors),
        role=F.lit("tool_call"),
        id=F.col("id"),
        name=F.col("name"),
        arguments=F.coalesce("value", F.col("arguments").cast("variant")),
        depends_on=F.when(
            F.size("depends_on") > 0, F.sort_array(F.array_distinct("depends_on"))
        ),
    )


def _result_events(results: DataFrame, links: DataFrame) -> DataFrame:
    is_matched = F.col("answered").eqNullSafe(F.struct("turn", "message"))
    sort_key = F.when(
        is_matched, F.col("called").withField("step", F.col("called.step") + 1)
    ).otherwise(F.struct(*_ORDER_COLUMNS))
    errors = _error_flags(
        no_call=F.isnull("called"), repeated_result=F.isnotnull("called") & ~is_matched
    )
    reordered = results.join(links, "link", "left").select(
        "conv_id",
        *(sort_key[name].alias(name) for name in _ORDER_COLUMNS),
        "tool_call_id",
        "text",
        errors.alias("faults"),
    )
    return _to_events(
        reordered,
        "result",
        F.col("faults"),
        role=F.lit("tool"),
        id=F.col("tool_call_id"),
        content=F.col("text"),
    )


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one event per message, call and result, with its ``kind``, ``errors`` and canonical ``json``.

    Sorting a conversation's events by ``turn``, ``message`` and ``step`` gives a topological order: each
    message is followed by its calls in dependency order, and each call by its result, regardless of where
    the result was logged. A call can only depend on calls in the same or an earlier message.

    Invalid events are kept and flagged in ``errors``. For a duplicate id, the first call is matched to the
    first result and other results keep their logged position. Null arguments default to ``{}``, and a tool with
    null parameters accepts any arguments. If a tool name has several schemas, the last in sort order is used.
    """
    messages = _prepare_messages(messages).withColumn("step", F.lit(0))
    is_result = F.isnotnull("tool_call_id") | F.col("role").eqNullSafe("tool")
    calls = materialize(_explode_calls(messages))
    results = messages.filter(is_result).select("*", _call_join_key("tool_call_id"))
    # Aggregate both sides to one row per join key, so a hot id cannot skew the join or inflate its hash table.
    first_calls = calls.groupBy("link").agg(
        F.min(F.struct(*_ORDER_COLUMNS)).alias("called"), F.count("*").alias("n_calls")
    )
    first_results = results.groupBy("link").agg(
        F.min(F.struct("turn", "message")).alias("answered")
    )
    links = materialize(
        first_calls.join(first_results.hint("shuffle_hash"), "link", "left")
    )
    no_errors = F.array().cast("array<string>")
    message_events = _to_events(
        messages.filter(~is_result),
        "message",
        no_errors,
        role=F.col("role"),
        content=F.col("text"),
    )
    return message_events.union(_call_events(calls, links, tools)).union(
        _result_events(results, links)
    )


def format_conversations(
    messages: DataFrame, tools: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Serialize each conversation's events as a canonical ``json`` document, in ``link_tool_calls`` order.

    Long conversations are split into parts spanning ``turns_per_part`` turn numbers, so they are never
    collected into a single row. Read the parts in ``first_turn``, ``piece`` order. If tied turn numbers put
    more than ``turns_per_part`` messages in a part, it is split further by turn and hash. Each row also
    includes event counts by kind and the number of events with errors.

    Rows with a null ``conv_id`` form one conversation, null turns sort first, and a null role or text is
    omitted from the JSON. Text is never truncated. Messages within a turn are ordered by content hash for
    deterministic output, and rows are deduplicated. Extra columns are ignored, and empty input returns no rows.
    """
    part_start = F.col("turn") - F.pmod("turn", F.lit(turns_per_part))
    part_key = F.xxhash64("conv_id", part_start, F.isnull("turn")).alias("part")
    sizes = (
        _prepare_messages(messages)
        .groupBy(part_key)
        .agg(F.ceil(F.count("*") / turns_per_part).alias("n_pieces"))
    )
    oversized_parts = broadcast_if_small(materialize(sizes.filter("n_pieces > 1")))
    events = (
        link_tool_calls(messages, tools)
        .select("*", part_key)
        .join(oversized_parts, "part", "left")
    )
    first_turn = (
        F.when(F.isnull("n_pieces"), part_start)
        .otherwise(F.col("turn"))
        .alias("first_turn")
    )
    piece = F.zeroifnull(
        F.floor((F.col("message") / 2.0**64 + 0.5) * F.col("n_pieces"))
    ).alias("piece")
    sorted_events = F.sort_array(
        F.collect_set(F.struct(*_ORDER_COLUMNS, "kind", "errors", "json"))
    ).alias("events")

    def count_events(predicate) -> Column:
        return F.size(F.filter("events", predicate)).cast("long")

    return (
        events.groupBy("conv_id", first_turn, piece)
        .agg(sorted_events)
        .select(
            "conv_id",
            "first_turn",
            "piece",
            count_events(lambda event: event["kind"] == "message").alias("n_messages"),
            count_events(lambda event: event["kind"] == "call").alias("n_calls"),
            count_events(lambda event: event["kind"] == "result").alias("n_results"),
            count_events(lambda event: F.size(event["errors"]) > 0).alias("n_invalid"),
            F.concat(
                F.lit('{"messages":['), F.array_join("events.json", ","), F.lit("]}")
            ).alias("json"),
        )
    )
