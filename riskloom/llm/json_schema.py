"""JSON Schema validation using built-in Spark expressions.

Values and schemas are both columns, so each row can have its own schema. ``KEYWORDS`` are evaluated at any depth, while
``ANNOTATIONS`` and names prefixed with ``x-`` are ignored. Any other keyword is reported as unchecked, as is a ``$ref``
that is circular or does not resolve within the same schema, and a ``pattern`` that is not a valid Java regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.documents import let

KEYWORDS = (
    *("type", "enum", "const", "$ref", "allOf", "anyOf", "oneOf", "not"),
    *(
        "minimum",
        "maximum",
        "exclusiveMinimum",
        "exclusiveMaximum",
        "minLength",
        "maxLength",
        "pattern",
    ),
    *("items", "prefixItems", "minItems", "maxItems", "uniqueItems"),
    *(
        "properties",
        "additionalProperties",
        "required",
        "minProperties",
        "maxProperties",
    ),
)
ANNOTATIONS = (
    *(
        "$schema",
        "$comment",
        "$defs",
        "definitions",
        "title",
        "description",
        "default",
        "examples",
    ),
    *(
        "format",
        "deprecated",
        "readOnly",
        "writeOnly",
        "contentEncoding",
        "contentMediaType",
    ),
)

# Maps variant types to JSON types. Unlisted variant types are fractional numbers or integers wider than 64 bits.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "BIGINT": "integer",
}
_FIELDS = "map<string, variant>"
_ELEMENTS = "array<variant>"
_BRANCHING_KEYWORDS = ("anyOf", "oneOf", "not")
# Violations inside a combinator (anyOf, oneOf, not) are scoped to their branch. ``choice`` is empty in the root scope.
_SCOPE_FIELD = "scope: struct<choice: string, branch: int>"
_STATE_SCHEMA = (
    f"struct<pending: array<struct<{_SCOPE_FIELD}, path: string, schema: variant, value: variant, refs: array<string>>>,"
    f" found: array<struct<{_SCOPE_FIELD}, problem: string>>,"
    f" choices: array<struct<{_SCOPE_FIELD}, id: string, keyword: string, path: string, n_branches: int>>>"
)


def find_violations(value: Column, schema: Column) -> Column:
    """Validate the variant ``value`` against the JSON string ``schema`` and return an array of ``<keyword> <path>``.

    Constraints that apply to a value but cannot be evaluated are reported as ``unchecked_keyword <keyword> <path>``.

    Subschemas are traversed breadth-first, then combinators are evaluated from innermost to outermost. The traversal
    is bounded because a schema's depth cannot exceed its number of opening braces, and references can traverse the
    schema at most once per nesting level of the value.
    """

    def traverse(root: Column) -> Column:
        def visit_level(state: Column, level: Column) -> Column:
            def merge_results(results: Column) -> Column:
                accumulated = (
                    F.concat(state[name], F.flatten(results[name]))
                    for name in ("found", "choices")
                )
                return F.struct(F.flatten(results["pending"]), *accumulated).cast(
                    _STATE_SCHEMA
                )

            results = F.transform(
                state["pending"],
                lambda node, i: _visit_node(node, root, F.concat_ws(".", level, i)),
            )
            return F.when(
                F.size(state["pending"]) > 0, let(results, merge_results)
            ).otherwise(state)

        n_passes = F.when(
            schema.contains("$ref"),
            F.regexp_count(F.to_json(value), F.lit(r"[\[{]")) + 1,
        ).otherwise(1)
        levels = F.sequence(F.lit(0), F.regexp_count(schema, F.lit(r"\{")) * n_passes)
        initial_state = F.struct(
            F.array(_node(_scope(), F.lit("$"), root, value)), F.array(), F.array()
        ).cast(_STATE_SCHEMA)
        return F.aggregate(levels, initial_state, visit_level, _collect_violations)

    return let(F.try_parse_json(schema), traverse)


def _scope(combinator_id: Column | str = "", branch: Column | int = 0) -> Column:
    return F.struct(F.lit(combinator_id).alias("choice"), F.lit(branch).alias("branch"))


def _node(
    scope: Column,
    path: Column,
    schema: Column,
    value: Column,
    refs: Column | None = None,
) -> Column:
    """Build a node pairing a value with a subschema. ``refs`` tracks the references already followed for this value."""
    refs = F.array().cast("array<string>") if refs is None else refs
    fields = {
        "scope": scope,
        "path": path,
        "schema": schema,
        "value": value,
        "refs": refs,
    }
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _finding(scope: Column, *message_parts: Column) -> Column:
    return F.struct(
        scope.alias("scope"), F.concat_ws(" ", *message_parts).alias("problem")
    )


def _unchecked_finding(node: Column, keyword: Column) -> Column:
    return _finding(_scope(), F.lit("unchecked_keyword"), keyword, node["path"])


def _get_keyword(node: Column, name: str, data_type: str) -> Column:
    return F.try_variant_get(node["schema"], f"$.{name}", data_type)


def _concat_arrays(*arrays: Column) -> Column:
    return F.concat(*(F.coalesce(array, F.array()) for array in arrays))


def _visit_node(node: Column, root: Column, node_id: Column) -> Column:
    """Return the pending nodes, findings and combinators that this node adds to the traversal state."""
    scope = node["scope"]
    path = node["path"]
    ref = _get_keyword(node, "$ref", "string")
    ref_target = F.when(
        ~F.array_contains(node["refs"], ref) & ref.rlike("^#(/|$)"),
        _resolve_ref(root, ref),
    )

    def expand_branches(name: str) -> Column:
        def build_branch_node(schema: Column, index: Column) -> Column:
            branch_scope = (
                _scope(F.concat(node_id, F.lit(name)), index)
                if name in _BRANCHING_KEYWORDS
                else scope
            )
            return _node(branch_scope, path, schema, node["value"], node["refs"])

        subschema = _get_keyword(node, name, "variant")
        schemas = (
            F.when(subschema.isNotNull(), F.array(subschema))
            if name == "not"
            else _get_keyword(node, name, _ELEMENTS)
        )
        return F.transform(schemas, build_branch_node)

    def build_combinator(name: str) -> Column:
        n_branches = (
            F.lit(1)
            if name == "not"
            else F.array_size(_get_keyword(node, name, _ELEMENTS))
        )
        combinator = F.struct(
            scope, F.concat(node_id, F.lit(name)), F.lit(name), path, n_branches
        )
        return F.when(
            _get_keyword(node, name, "variant").isNotNull(), F.array(combinator)
        )

    ref_nodes = F.array(
        _node(scope, path, ref_target, node["value"], F.array_append(node["refs"], ref))
    )
    pending = _concat_arrays(
        _child_nodes(node),
        F.when(ref.isNotNull(), ref_nodes),
        *map(expand_branches, ("allOf", *_BRANCHING_KEYWORDS)),
    )
    findings = F.concat(
        F.transform(
            _node_violations(node), lambda violation: _finding(scope, violation)
        ),
        F.transform(
            _unchecked_keywords(node, root, ref_target),
            lambda name: _unchecked_finding(node, name),
        ),
    )
    nodes_with_schema = F.filter(pending, lambda child: child["schema"].isNotNull())
    return F.struct(
        nodes_with_schema,
        findings,
        _concat_arrays(*map(build_combinator, _BRANCHING_KEYWORDS)),
    ).cast(_STATE_SCHEMA)


def _collect_violations(state: Column) -> Column:
    def evaluate_combinator(findings: Column, combinator: Column) -> Column:
        failed_branches = F.array_distinct(
            F.filter(
                findings["scope"], lambda scope: scope["choice"] == combinator["id"]
            )
        )
        n_passed = combinator["n_branches"] - F.size(failed_branches)
        keyword = combinator["keyword"]
        is_valid = (
            F.when(keyword == "anyOf", n_passed > 0)
            .when(keyword == "not", n_passed == 0)
            .otherwise(n_passed == 1)
        )
        violations = F.array(_finding(combinator["scope"], keyword, combinator["path"]))
        return F.when(is_valid, findings).otherwise(F.concat(findings, violations))

    circular_refs = F.transform(
        state["pending"], lambda node: _unchecked_finding(node, F.lit("$ref"))
    )
    findings = F.aggregate(
        F.reverse(state["choices"]),
        F.concat(state["found"], circular_refs),
        evaluate_combinator,
    )
    return F.array_distinct(
        F.filter(findings, lambda finding: finding["scope"]["choice"] == "")["problem"]
    )


def _resolve_ref(root: Column, ref: Column) -> Column:
    def resolve_token(schema: Column, token: Column) -> Column:
        name = F.regexp_replace(F.regexp_replace(token, "~1", "/"), "~0", "~")
        element = F.get(schema.try_cast(_ELEMENTS), token.try_cast("int"))
        return F.coalesce(F.try_element_at(schema.try_cast(_FIELDS), name), element)

    pointer = F.try_url_decode(F.regexp_replace(ref, r"\+", "%2B"))
    return F.aggregate(
        F.regexp_extract_all(pointer, F.lit("/([^/]*)")), root, resolve_token
    )


def _is_valid_regex(pattern: Column) -> Column:
    """Check that the pattern compiles as a Java regex. Matching against an invalid pattern would fail the job."""
    return F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    ).isNotNull()


def _unchecked_keywords(node: Column, root: Column, ref_target: Column) -> Column:
    def is_unchecked(name: Column) -> Column:
        root_id = F.try_variant_get(root, "$.$id", "string")
        return (
            F.when(name == "$ref", ref_target.isNull())
            .when(
                name == "$id", ~_get_keyword(node, "$id", "string").eqNullSafe(root_id)
            )
            .when(
                name == "pattern",
                ~_is_valid_regex(_get_keyword(node, "pattern", "string")),
            )
            .when(name == "items", _get_keyword(node, "items", _ELEMENTS).isNotNull())
            .otherwise(~name.isin(*KEYWORDS, *ANNOTATIONS) & ~name.startswith("x-"))
        )

    return _concat_arrays(
        F.filter(F.map_keys(node["schema"].try_cast(_FIELDS)), is_unchecked)
    )


def _node_violations(node: Column) -> Column:
    value = node["value"]

    def get_exclusive_bound(name: str, inclusive_name: str) -> Column:
        """Return the exclusive bound. Older drafts and OpenAPI 3.0 use a flag that makes the inclusive one exclusive."""
        raw_bound = _get_keyword(node, name, "string")
        return F.when(
            raw_bound == "true", _get_keyword(node, inclusive_name, "double")
        ).otherwise(raw_bound.try_cast("double"))

    def check_constraints(json_type: Column) -> Column:
        types = F.coalesce(
            _get_keyword(node, "type", "array<string>"),
            F.array(_get_keyword(node, "type", "string")),
        )
        enum_values = F.transform(
            _get_keyword(node, "enum", _ELEMENTS),
            lambda enum_value: F.to_json(enum_value),
        )
        number = F.when(json_type.isin("integer", "number"), value.try_cast("double"))
        n_chars = F.when(json_type == "string", F.length(value.try_cast("string")))
        n_items = F.array_size(value.try_cast(_ELEMENTS))
        n_fields = F.array_size(F.map_keys(value.try_cast(_FIELDS)))
        items = F.transform(value.try_cast(_ELEMENTS), lambda item: F.to_json(item))
        pattern = _get_keyword(node, "pattern", "string")
        can_match = (
            pattern.isNotNull() & (json_type == "string") & _is_valid_regex(pattern)
        )
        failure_conditions = {
            "unexpected": ~node["schema"].try_cast("boolean"),
            "type": ~(
                F.array_contains(types, json_type)
                | (json_type == "integer") & F.array_contains(types, "number")
            ),
            "enum": ~F.array_contains(enum_values, F.to_json(value)),
            "const": F.to_json(_get_keyword(node, "const", "variant"))
            != F.to_json(value),
            "minimum": number < _get_keyword(node, "minimum", "double"),
            "maximum": number > _get_keyword(node, "maximum", "double"),
            "exclusiveMinimum": number
            <= get_exclusive_bound("exclusiveMinimum", "minimum"),
            "exclusiveMaximum": number
            >= get_exclusive_bound("exclusiveMaximum", "maximum"),
            "pattern": F.when(
                can_match, ~F.regexp_like(value.try_cast("string"), pattern)
            ),
            "minLength": n_chars < _get_keyword(node, "minLength", "long"),
            "maxLength": n_chars > _get_keyword(node, "maxLength", "long"),
            "minItems": n_items < _get_keyword(node, "minItems", "long"),
            "maxItems": n_items > _get_keyword(node, "maxItems", "long"),
            "uniqueItems": F.when(
                _get_keyword(node, "uniqueItems", "boolean"),
                n_items > F.size(F.array_distinct(items)),
            ),
            "minProperties": _get_keyword(node, "minProperties", "long") > n_fields,
            "maxProperties": _get_keyword(node, "maxProperties", "long") < n_fields,
        }
        violations = F.array(
            *(
                F.when(condition, F.concat(F.lit(f"{name} "), node["path"]))
                for name, condition in failure_conditions.items()
            )
        )
        missing_fields = F.array_except(
            _get_keyword(node, "required", "array<string>"),
            F.map_keys(value.try_cast(_FIELDS)),
        )
        required_violations = F.transform(
            missing_fields,
            lambda name: F.format_string("required %s.%s", node["path"], name),
        )
        return F.array_compact(
            F.concat(violations, F.coalesce(required_violations, F.array()))
        )

    type_map = F.create_map(
        *(F.lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    json_type = F.try_element_at(
        type_map, F.substring_index(F.schema_of_variant(value), "<", 1)
    )
    return let(
        F.coalesce(
            json_type,
            F.when(value.try_cast("double") % 1 == 0, "integer").otherwise("number"),
        ),
        check_constraints,
    )


def _child_nodes(node: Column) -> Column:
    def build_field_node(entry: Column) -> Column:
        property_schema = F.try_element_at(
            _get_keyword(node, "properties", _FIELDS), entry["key"]
        )
        schema = F.coalesce(
            property_schema, _get_keyword(node, "additionalProperties", "variant")
        )
        return _node(
            node["scope"],
            F.concat_ws(".", node["path"], entry["key"]),
            schema,
            entry["value"],
        )

    def build_element_node(value: Column, index: Column) -> Column:
        schema = F.coalesce(
            F.get(_get_keyword(node, "prefixItems", _ELEMENTS), index),
            _get_keyword(node, "items", "variant"),
        )
        return _node(
            node["scope"], F.format_string("%s[%d]", node["path"], index), schema, value
        )

    fields = F.transform(
        F.map_entries(node["value"].try_cast(_FIELDS)), build_field_node
    )
    elements = F.transform(node["value"].try_cast(_ELEMENTS), build_element_node)
    return F.coalesce(fields, elements)
