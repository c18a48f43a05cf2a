"""JSON canonicalisation and JSON Schema validation using built-in expressions on Spark's variant type.

Spark expressions cannot recurse, so validation is a breadth-first traversal of *nodes*, each pairing a value
with a subschema. A node under an ``anyOf``, ``oneOf`` or ``not`` combinator (a *choice*) belongs to one of its
*branches*, and its errors are scoped to that branch. Combinators are evaluated afterwards, innermost first.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps variant type names to JSON types. Any unlisted type is a number.
VARIANT_TO_JSON_TYPE = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}

# JSON Schema keywords that are validated, and annotation keywords that need no validation.
SUPPORTED_KEYWORDS = (
    "type enum const required properties additionalProperties minProperties maxProperties items minItems maxItems "
    "uniqueItems minimum maximum exclusiveMinimum exclusiveMaximum minLength maxLength pattern "
    "$ref allOf anyOf oneOf not"
).split()
ANNOTATION_KEYWORDS = (
    "$schema $id $comment $defs definitions title description default examples deprecated readOnly writeOnly format"
).split()
# In older drafts, these keywords take a value of this type and have different semantics.
LEGACY_KEYWORD_TYPES = {
    "items": "ARRAY",
    "exclusiveMinimum": "BOOLEAN",
    "exclusiveMaximum": "BOOLEAN",
}

UNSUPPORTED_KEYWORD_ERROR = "unsupported_keyword"
# Spark's parser rejects values nested deeper than this.
MAX_NESTING = 1000


def parse_strict_json(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON value with no duplicate keys.

    ``to_json`` of a variant is canonical: keys are sorted, and whitespace and escapes are normalised.
    """
    # The parser ignores trailing content after the first value. To detect it, wrap the text in an array
    # and require the next element to be a sentinel that the text cannot forge.
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap(items: Column) -> Column:
        return F.when(
            F.try_variant_get(items, "$[1]", "long") == sentinel,
            F.try_variant_get(items, "$[0]", "variant"),
        )

    return F.transform(F.array(wrapped), unwrap)[0]


def prepare_schema(text: Column) -> Column:
    """Parse schema text into the struct that ``schema_errors`` expects, or null if it is not valid JSON."""
    # Without references, a schema's object count is an upper bound on its depth.
    root = parse_strict_json(text)
    depth = F.regexp_count(text, F.lit(r"\{"))
    has_refs = F.to_json(parse_strict_json(text)).contains('"$ref"')
    return F.when(root.isNotNull(), _struct(root=root, depth=depth, refers=has_refs))


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once."""
    return F.transform(F.array(value), func)[0]


def _concat_arrays(*arrays: Column) -> Column:
    return F.concat(*(F.coalesce(array, F.array()) for array in arrays))


def _as_map(value: Column) -> Column:
    return value.try_cast("map<string,variant>")


def _get_keyword(node: Column, name: str, data_type: str | None = None) -> Column:
    value = F.try_element_at(node["keywords"], F.lit(name))
    return value.try_cast(data_type) if data_type else value


def _make_node(
    path: Column,
    value: Column,
    schema: Column,
    branch: Column,
    visited_refs: Column | None = None,
) -> Column:
    """Build a validation node. ``visited_refs`` lists the references followed for this value, to detect cycles."""
    visited_refs = (
        F.array().cast("array<string>") if visited_refs is None else visited_refs
    )
    return _struct(
        path=path,
        value=value,
        schema=schema,
        keywords=_as_map(schema),
        branch=branch,
        followed=visited_refs,
    )


def _resolve_ref(node: Column, root: Column) -> Column:
    """Resolve a node's ``$ref`` to a subschema, or null if the reference is external, dangling or circular."""
    pointer = _get_keyword(node, "$ref", "string")

    def resolve_token(parent: Column, token: Column) -> Column:
        name = F.regexp_replace(F.regexp_replace(token, "~1", "/"), "~0", "~")
        item = F.get(parent.try_cast("array<variant>"), name.try_cast("int"))
        return F.coalesce(F.try_element_at(_as_map(parent), name), item)

    can_follow = pointer.rlike("^#(/|$)") & ~F.array_contains(node["followed"], pointer)
    return F.when(
        can_follow,
        F.aggregate(
            F.regexp_extract_all(pointer, F.lit("/([^/]*)")), root, resolve_token
        ),
    )


def _combinators(node: Column, name: Column) -> Column:
    """Return a node's combinators, each with a unique ``name`` and its subschemas in ``options``."""
    negated_schema = _get_keyword(node, "not")
    options = {
        keyword: _get_keyword(node, keyword, "array<variant>")
        for keyword in ("anyOf", "oneOf")
    }
    options["not"] = F.when(negated_schema.isNotNull(), F.array(negated_schema))
    location = {"path": node["path"], "branch": node["branch"]}
    combinators = (
        _struct(
            name=F.concat(name, F.lit(keyword)),
            keyword=F.lit(keyword),
            options=schemas,
            **location,
        )
        for keyword, schemas in options.items()
    )
    return F.filter(F.array(*combinators), lambda choice: choice["options"].isNotNull())


def _children(node: Column, name: Column, root: Column) -> Column:
    """Return child nodes for properties and items that have a subschema, and for subschemas of the value itself."""
    path = node["path"]
    value = node["value"]
    branch = node["branch"]

    def make_property_nodes(properties: Column) -> Column:
        def make_property_node(entry: Column) -> Column:
            schema = F.coalesce(
                F.try_element_at(properties, entry["key"]),
                _get_keyword(node, "additionalProperties"),
            )
            return _make_node(
                F.concat_ws(".", path, entry["key"]), entry["value"], schema, branch
            )

        return F.transform(F.map_entries(_as_map(value)), make_property_node)

    def make_item_node(item: Column, index: Column) -> Column:
        return _make_node(
            F.format_string("%s[%d]", path, index),
            item,
            _get_keyword(node, "items"),
            branch,
        )

    def make_branch_nodes(choice: Column) -> Column:
        def make_branch_node(schema: Column, index: Column) -> Column:
            return _make_node(
                path,
                value,
                schema,
                _struct(choice=choice["name"], option=index),
                node["followed"],
            )

        return F.transform(choice["options"], make_branch_node)

    all_of_schemas = _get_keyword(node, "allOf", "array<variant>")
    pointer = _get_keyword(node, "$ref", "string")
    ref_node = _make_node(
        path,
        value,
        _resolve_ref(node, root),
        branch,
        F.concat(node["followed"], F.array(pointer)),
    )
    children = _concat_arrays(
        _let(_as_map(_get_keyword(node, "properties")), make_property_nodes),
        F.transform(value.try_cast("array<variant>"), make_item_node),
        F.transform(
            all_of_schemas,
            lambda schema: _make_node(path, value, schema, branch, node["followed"]),
        ),
        F.when(pointer.isNotNull(), F.array(ref_node)),
        F.flatten(F.transform(_combinators(node, name), make_branch_nodes)),
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _valid_pattern(node: Column) -> Column:
    """Return a node's pattern, or null if it is an invalid regex, which would otherwise fail the whole job."""
    pattern = _get_keyword(node, "pattern", "string")
    return F.when(
        pattern.isNotNull(),
        F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern),
    )


def _violations(node: Column, json_type: Column) -> Column:
    """Return the constraint violations of a node's value given its JSON type, excluding those of its children."""
    value = node["value"]
    value_json = F.to_json(node["value"])
    number = F.when(json_type == "number", value.try_cast("double"))
    string = F.when(json_type == "string", value.try_cast("string"))
    items = value.try_cast("array<variant>")
    property_names = F.map_keys(_as_map(value))
    types = F.coalesce(
        _get_keyword(node, "type", "array<string>"),
        F.split(_get_keyword(node, "type", "string"), ","),
    )
    is_integer = F.array_contains(types, "integer") & (number % 1).eqNullSafe(0)
    n_distinct = F.array_size(
        F.array_distinct(F.transform(items, lambda item: F.to_json(item)))
    )
    conditions = {
        "unexpected": ~node["schema"].try_cast("boolean"),
        "type": ~(F.array_contains(types, json_type) | is_integer),
        "enum": ~F.exists(
            _get_keyword(node, "enum", "array<variant>"),
            lambda allowed: F.to_json(allowed) == value_json,
        ),
        "const": F.to_json(_get_keyword(node, "const")) != value_json,
        "pattern": ~F.regexp_like(string, _valid_pattern(node)),
        "uniqueItems": F.when(
            _get_keyword(node, "uniqueItems", "boolean"),
            n_distinct < F.array_size(items),
        ),
        "minimum": _get_keyword(node, "minimum", "double") > number,
        "maximum": _get_keyword(node, "maximum", "double") < number,
        "exclusiveMinimum": _get_keyword(node, "exclusiveMinimum", "double") >= number,
        "exclusiveMaximum": _get_keyword(node, "exclusiveMaximum", "double") <= number,
    }
    sizes = {
        "Length": F.length(string),
        "Items": F.array_size(items),
        "Properties": F.array_size(property_names),
    }
    for name, size in sizes.items():
        conditions[f"min{name}"] = _get_keyword(node, f"min{name}", "long") > size
        conditions[f"max{name}"] = _get_keyword(node, f"max{name}", "long") < size
    errors = F.array(
        *(
            F.when(violated, F.concat(F.lit(f"{name}:"), node["path"]))
            for name, violated in conditions.items()
        )
    )
    missing_names = F.array_except(
        _get_keyword(node, "required", "array<string>"), property_names
    )
    required_errors = F.transform(
        missing_names,
        lambda name: F.format_string("required:%s.%s", node["path"], name),
    )
    return _concat_arrays(
        F.filter(errors, lambda error: error.isNotNull()), required_errors
    )


def _node_errors(node: Column, root: Column, root_branch: Column) -> Column:
    """Return a node's errors: violations in its own branch, and unsupported keywords in ``root_branch``."""

    def is_unsupported(name: Column, value: Column) -> Column:
        condition = F.when(name == "$ref", _resolve_ref(node, root).isNull())
        condition = condition.when(name == "pattern", _valid_pattern(node).isNull())
        for keyword, legacy_type in LEGACY_KEYWORD_TYPES.items():
            condition = condition.when(
                name == keyword, F.schema_of_variant(value).startswith(legacy_type)
            )
        return condition.otherwise(
            ~name.isin(*SUPPORTED_KEYWORDS, *ANNOTATION_KEYWORDS)
            & ~name.startswith("x-")
        )

    type_map = F.create_map(
        *(F.lit(part) for entry in VARIANT_TO_JSON_TYPE.items() for part in entry)
    )
    mapped_type = F.try_element_at(
        type_map, F.substring_index(F.schema_of_variant(node["value"]), "<", 1)
    )
    violations = _let(
        F.coalesce(mapped_type, F.lit("number")),
        lambda json_type: _violations(node, json_type),
    )
    unsupported = F.map_keys(F.map_filter(node["keywords"], is_unsupported))
    return _concat_arrays(
        F.transform(violations, lambda text: _struct(text=text, branch=node["branch"])),
        F.transform(
            unsupported,
            lambda name: _struct(
                text=F.concat(F.lit(f"{UNSUPPORTED_KEYWORD_ERROR}:"), name),
                branch=root_branch,
            ),
        ),
    )


def _evaluate_combinator(errors: Column, choice: Column) -> Column:
    """Append an error to a combinator's enclosing branch if the wrong number of its subschemas passed."""
    failed = F.array_distinct(
        F.filter(errors["branch"], lambda branch: branch["choice"] == choice["name"])[
            "option"
        ]
    )
    n_passed = F.size(choice["options"]) - F.size(failed)
    keyword = choice["keyword"]
    is_violated = (
        F.when(keyword == "anyOf", n_passed == 0)
        .when(keyword == "oneOf", n_passed != 1)
        .otherwise(n_passed > 0)
    )
    error = _struct(
        text=F.concat_ws(":", keyword, choice["path"]), branch=choice["branch"]
    )
    return F.when(is_violated, F.concat(errors, F.array(error))).otherwise(errors)


def schema_errors(value: Column, schema: Column) -> Column:
    """Validate a variant against a schema from ``prepare_schema``, returning sorted ``keyword:path`` errors.

    ``SUPPORTED_KEYWORDS`` are validated at any nesting depth. Patterns use Java regex syntax, and references
    are resolved within the schema and may be recursive. ``ANNOTATION_KEYWORDS`` and ``x-...`` extensions are
    ignored. Any other keyword that applies to the value, an invalid pattern or an unresolvable reference
    produces ``unsupported_keyword:<keyword>``, so a value never passes a constraint that was not checked.
    """
    root = schema["root"]
    root_branch = _struct(choice=F.lit(""), option=F.lit(0))
    branch_ddl = "branch struct<choice string, option int>"
    choice_ddl = f"name string, keyword string, options array<variant>, path string, {branch_ddl}"
    initial_state = _struct(
        level=F.array(_make_node(F.lit("$"), value, root, root_branch)),
        errors=F.array().cast(f"array<struct<text string, {branch_ddl}>>"),
        choices=F.array().cast(f"array<struct<{choice_ddl}>>"),
    )

    def process_level(state: Column, depth: Column) -> Column:
        def flat_map_nodes(func: Callable[[Column, Column], Column]) -> Column:
            return F.flatten(
                F.transform(
                    state["level"],
                    lambda node, idx: func(node, F.concat_ws(".", depth, idx)),
                )
            )

        next_state = _struct(
            level=flat_map_nodes(lambda node, name: _children(node, name, root)),
            errors=F.concat(
                state["errors"],
                flat_map_nodes(lambda node, _: _node_errors(node, root, root_branch)),
            ),
            choices=F.concat(flat_map_nodes(_combinators), state["choices"]),
        )
        return F.when(F.size(state["level"]) > 0, next_state).otherwise(state)

    def finalise_errors(state: Column) -> Column:
        errors = F.aggregate(state["choices"], state["errors"], _evaluate_combinator)
        return F.sort_array(
            F.array_distinct(
                F.filter(errors, lambda error: error["branch"] == root_branch)["text"]
            )
        )

    nesting = F.least(
        F.regexp_count(F.to_json(value), F.lit(r"[\[{]")), F.lit(MAX_NESTING)
    )
    n_levels = schema["depth"] * F.when(schema["refers"], nesting + 1).otherwise(1)
    return F.aggregate(
        F.sequence(F.lit(0), n_levels), initial_state, process_level, finalise_errors
    )
