"""Plain Python references for schema validation and conversation formatting, with random input generators."""

import json
import random
import re

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def random_value(rng: random.Random, depth: int = 2):
    """Generate a small random JSON value."""
    kind = rng.randrange(4 if depth else 2)
    if kind == 2:
        return [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    if kind == 3:
        return {
            name: random_value(rng, depth - 1)
            for name in rng.sample("abc", rng.randrange(4))
        }
    return rng.choice([None, True, 0, 1, 2, 2.5, "", "a", "ab", "1"])


def random_schema(rng: random.Random) -> dict:
    """Generate a JSON Schema that may reference a shared definition or, from items and properties, its own root."""

    def build_schema(depth: int, references: list[str]):
        def build_subschema():
            return build_schema(depth - 1, references)

        def build_member_schema():
            return (
                build_schema(depth - 1, [*references, "#"])
                if rng.random() < 0.8
                else rng.random() < 0.5
            )

        bounds = [
            f"{prefix}{suffix}"
            for prefix in ("min", "max")
            for suffix in ("imum", "Length", "Items", "Properties")
        ]
        generators = dict.fromkeys(
            [*bounds, "exclusiveMinimum", "exclusiveMaximum"], lambda: rng.randrange(3)
        )
        generators |= {
            "type": lambda: rng.sample([*JSON_TYPES.values(), "number", "integer"], 4),
            "enum": lambda: [random_value(rng, 0) for _ in range(6)],
            "const": lambda: random_value(rng, 1),
            "required": lambda: rng.sample("abc", 1),
            "pattern": lambda: rng.choice(["^a", "b$", "[0-9]"]),
            "uniqueItems": lambda: True,
        }
        nested_generators = {
            "not": build_subschema,
            "items": build_member_schema,
            "additionalProperties": build_member_schema,
        }
        nested_generators |= dict.fromkeys(
            ["allOf", "anyOf", "oneOf"], lambda: [build_subschema(), build_subschema()]
        )
        nested_generators["properties"] = lambda: {
            name: build_member_schema() for name in "ab"
        }
        nested_generators |= (
            {"$ref": lambda: rng.choice(references)} if references else {}
        )
        keywords = rng.sample(list(generators), 2) + rng.sample(
            list(nested_generators), rng.randrange(3) if depth else 0
        )
        return {
            keyword: (generators | nested_generators)[keyword]() for keyword in keywords
        }

    return {**build_schema(3, ["#/$defs/a~1b"]), "$defs": {"a/b": build_schema(1, [])}}


def find_schema_violations(schema, value, root, path: str = "$") -> list[str]:
    """Validate a value against a schema and return the violations as sorted ``keyword:path`` strings."""
    if isinstance(schema, bool):
        return [] if schema else [f"unexpected:{path}"]

    def serialize(obj) -> str:
        return json.dumps(obj, sort_keys=True)

    def count_matches(subschemas) -> int:
        return sum(
            not find_schema_violations(subschema, value, root)
            for subschema in subschemas
        )

    json_type = JSON_TYPES.get(type(value), "number")
    violations = []
    validators = {
        "type": lambda types: json_type in types
        or json_type == "number"
        and "integer" in types
        and value % 1 == 0,
        "enum": lambda allowed: serialize(value) in map(serialize, allowed),
        "const": lambda expected: serialize(value) == serialize(expected),
        "anyOf": lambda subschemas: count_matches(subschemas) > 0,
        "oneOf": lambda subschemas: count_matches(subschemas) == 1,
        "not": lambda subschema: count_matches([subschema]) == 0,
    }
    if json_type == "number":
        validators |= {
            "minimum": lambda low: value >= low,
            "exclusiveMinimum": lambda low: value > low,
        }
        validators |= {
            "maximum": lambda high: value <= high,
            "exclusiveMaximum": lambda high: value < high,
        }
    if suffix := {"string": "Length", "array": "Items", "object": "Properties"}.get(
        json_type
    ):
        validators |= {
            f"min{suffix}": lambda low: len(value) >= low,
            f"max{suffix}": lambda high: len(value) <= high,
        }
    if json_type == "string":
        validators["pattern"] = lambda pattern: re.search(pattern, value)
    if json_type == "array":
        validators["uniqueItems"] = lambda enabled: not enabled or len(
            set(map(serialize, value))
        ) == len(value)
        for index, item in enumerate(value):
            violations += find_schema_violations(
                schema.get("items", True), item, root, f"{path}[{index}]"
            )
    if json_type == "object":
        violations += [
            f"required:{path}.{name}"
            for name in schema.get("required", [])
            if name not in value
        ]
        for name, member in value.items():
            member_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            violations += find_schema_violations(
                member_schema, member, root, f"{path}.{name}"
            )
    ref_schemas = (
        [root if schema["$ref"] == "#" else root["$defs"]["a/b"]]
        if "$ref" in schema
        else []
    )
    for subschema in schema.get("allOf", []) + ref_schemas:
        violations += find_schema_violations(subschema, value, root, path)
    return sorted(
        {
            *violations,
            *(
                f"{name}:{path}"
                for name in validators.keys() & schema
                if not validators[name](schema[name])
            ),
        }
    )


def _in_order(calls: list[tuple]) -> list[tuple]:
    """Topologically sort a message's tool calls, flagging those blocked by a dependency cycle."""
    ordered, pending = [], list(calls)
    while ready := [
        call for call in pending if not {other[0] for other in pending} & set(call[3])
    ]:
        ordered += ready
        pending = [call for call in pending if call not in ready]
    return [(*call, False) for call in ordered] + [(*call, True) for call in pending]


def _make_event(errors=(), **fields) -> dict:
    return {
        name: value
        for name, value in {**fields, "errors": list(errors) or None}.items()
        if value is not None
    }


def format_messages(messages: list[tuple], schemas: dict) -> list[dict]:
    """Convert (turn, role, text, calls, tool_call_id) messages to events. Turns must be unique and sorted."""
    first_turns, tool_results, events, seen_ids = {}, {}, [], set()
    for turn, role, text, calls, tool_call_id in messages:
        first_turns = {call[0]: turn for call in calls or [] if call[0]} | first_turns
        if role == "tool" and tool_call_id:
            tool_results.setdefault(tool_call_id, (turn, text))
    for turn, role, text, calls, tool_call_id in messages:
        if role != "tool":
            events.append(_make_event(role=role, content=text))
        elif tool_call_id not in first_turns or tool_results[tool_call_id][0] != turn:
            error = "repeated_result" if tool_call_id in first_turns else "no_call"
            events.append(
                _make_event([error], role=role, id=tool_call_id, content=text)
            )
        for call_id, name, arguments, dependencies, blocked_by_cycle in _in_order(
            calls or []
        ):
            try:
                value, is_json = json.loads(arguments or "{}"), True
            except ValueError:
                value, is_json = arguments, False
            external_dependencies = set(dependencies) - {call[0] for call in calls}
            error_flags = {
                "missing_id": call_id is None,
                "repeated_id": call_id in seen_ids,
                "no_result": call_id not in tool_results,
                "dependency_cycle": blocked_by_cycle,
                "unmet_dependency": any(
                    first_turns.get(dep_id, turn) >= turn
                    for dep_id in external_dependencies
                ),
                "unknown_tool": name not in schemas,
                "malformed_arguments": not is_json,
            }
            errors = [error for error, flagged in error_flags.items() if flagged]
            errors += (
                find_schema_violations(schemas[name], value, schemas[name])
                if is_json and name in schemas
                else []
            )
            fields = {
                "id": call_id,
                "name": name,
                "arguments": value,
                "depends_on": sorted(dependencies) or None,
            }
            events.append(_make_event(errors, role="tool_call", **fields))
            if call_id in tool_results and call_id not in seen_ids:
                events.append(
                    _make_event(
                        role="tool", id=call_id, content=tool_results[call_id][1]
                    )
                )
            seen_ids.update([call_id] if call_id else [])
    return events
