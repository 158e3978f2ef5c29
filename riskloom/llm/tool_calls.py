"""Convert chat logs with tool calls into canonical JSON transcripts, using only built-in Spark operations.

Calls and results are hash-joined on conversation and call id. The calls of a message are sorted topologically by their
dependencies, and their results are placed directly after that message, in call order. Arguments are validated against
the tool's schema. Invalid records are not dropped; their problems are reported alongside the transcript.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import let
from riskloom.llm.json_schema import find_violations
from riskloom.operators.reshape import union_by_name
from riskloom.operators.spread import N_ROWS, lookup_join, shuffle_lookup_join
from riskloom.workspace import checkpoint

TURNS_PER_PART = 4096

_MAX_TURN = 2**63 - 1
_CYCLE_SENTINEL = 2**31 - 1


def link_tool_calls(
    messages: DataFrame, tools: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return one row per conversation with its ``transcript``, message and call counts, ``problems`` and ``valid``.

    A message has ``conv_id``, an integer ``turn``, ``role``, ``text``, ``tool_calls`` and ``tool_call_id``. A call is
    a struct of ``id``, ``name``, ``arguments`` as JSON text and the ids that it ``depends_on``; a result is a message
    with the role ``tool``. ``tools`` has a ``name`` and its ``parameters`` as JSON Schema; for duplicate names, the
    lexicographically greatest schema is used. The transcript is compact JSON with sorted keys and null fields omitted.

    Each group must fit in one task, so a conversation is split into a new ``part`` every ``turns_per_part`` turns. A
    part that has more messages than that, because of duplicate turn numbers, is split by hash into ``piece`` rows.

    Identical rows are deduplicated. Distinct messages with the same turn are all kept, ordered by hash, and null turns
    sort last. Messages with a null ``conv_id`` form a single invalid conversation. The first call with a given id is
    matched to the first result with that id; other results stay at their own turn. Calls that are in or depend on a
    cycle sort last. Arguments that are not valid JSON are kept as a string. Extra columns are ignored, and empty input
    returns no rows.
    """
    content_hash = F.xxhash64(
        F.to_json(F.struct("role", "tool_calls", "tool_call_id")),
        F.isnull("text"),
        "text",
    )
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN))
    keyed_messages = messages.select(
        "conv_id",
        F.struct(turn.alias("turn"), content_hash.alias("content")).alias("message"),
        *("role", "text", "tool_call_id", "tool_calls"),
        F.col("role").eqNullSafe("tool").alias("is_result"),
    )
    calls = _validate_calls(keyed_messages, tools)
    results = keyed_messages.filter("is_result").withColumn(
        "link", _link_key("tool_call_id")
    )
    dependencies = calls.select(
        "conv_id",
        "call",
        "id",
        F.explode(F.array_compact("depends_on")).alias("needed"),
    )
    dependencies = dependencies.withColumn("link", _link_key("needed"))
    call_refs = union_by_name([calls, dependencies])
    links = _match_calls_to_results(
        union_by_name(
            [
                call_refs.select("link", "call", "needed"),
                results.select("link", "message"),
            ]
        )
    )

    entries = [
        _message_entries(
            keyed_messages.filter(~F.col("is_result")), F.col("message"), F.lit(-1)
        ),
        _result_entries(shuffle_lookup_join(results, links, "link")),
        _find_call_problems(shuffle_lookup_join(call_refs, links, "link")),
    ]
    return _build_transcripts(union_by_name(entries), keyed_messages, turns_per_part)


def sort_calls_topologically(calls: Column) -> Column:
    """Sort a message's calls by ``wave``, the length of each call's longest dependency chain, then by input order."""

    def compute_depths(parents: Column) -> Column:
        def assign_level(depths: Column, level: Column) -> Column:
            def resolve_depth(depth: Column, dependencies: Column) -> Column:
                return F.coalesce(
                    depth,
                    F.when(
                        F.forall(
                            dependencies, lambda parent: depths[parent].isNotNull()
                        ),
                        level,
                    ),
                )

            is_progressing = (level == 0) | F.array_contains(depths, level - 1)
            return F.when(
                is_progressing, F.zip_with(depths, parents, resolve_depth)
            ).otherwise(depths)

        initial_depths = F.transform(parents, lambda _: F.lit(None).cast("int"))
        return F.aggregate(
            F.sequence(F.lit(0), F.size(parents)), initial_depths, assign_level
        )

    def sort_by_depth(call_array: Column) -> Column:
        def find_parents(call: Column) -> Column:
            indices = F.transform(
                call["depends_on"],
                lambda call_id: F.array_position(call_array["id"], call_id).cast("int")
                - 1,
            )
            return F.coalesce(F.filter(indices, lambda index: index >= 0), F.array())

        def make_sort_key(depth: Column, index: Column) -> Column:
            return F.struct(
                F.coalesce(depth, F.lit(_CYCLE_SENTINEL)).alias("wave"),
                index.alias("place"),
            )

        sort_keys = F.sort_array(
            F.transform(
                let(F.transform(call_array, find_parents), compute_depths),
                make_sort_key,
            )
        )
        return F.transform(
            sort_keys,
            lambda key: call_array[key["place"]].withField("wave", key["wave"]),
        )

    return let(F.array_compact(calls), sort_by_depth)


def _link_key(call_id_col: str) -> Column:
    return F.struct("conv_id", F.col(call_id_col).alias("id"))


def _validate_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per call with its position (``call``), join key (``link``) and any tool or argument errors."""
    exploded = messages.select(
        "conv_id",
        "message",
        F.posexplode(sort_calls_topologically(F.col("tool_calls"))).alias(
            "step", "own"
        ),
    )
    fields = [
        f"own.{name}" for name in ("id", "name", "arguments", "depends_on", "wave")
    ]
    calls = exploded.select(
        "conv_id", F.struct("message", "step").alias("call"), *fields
    )
    call_counts = (
        messages.select(F.explode("tool_calls.name").alias("name"))
        .groupBy("name")
        .agg(F.count("*").alias(N_ROWS))
    )
    schemas = call_counts.join(
        tools.groupBy("name").agg(F.max("parameters").alias("schema")), "name", "left"
    )
    calls_with_schema = lookup_join(
        calls, schemas, "name", width="1 + length(concat_ws('', name, schema)) div 32"
    )

    def find_errors(arguments: Column) -> Column:
        return (
            F.when(F.col("schema").isNull(), F.array(F.lit("unknown_tool")))
            .when(arguments.isNull(), F.array(F.lit("malformed_arguments")))
            .otherwise(find_violations(arguments, F.col("schema")))
        )

    errors = let(F.try_parse_json("arguments"), find_errors).alias("faults")
    return checkpoint(
        calls_with_schema.select(
            "conv_id",
            "call",
            "id",
            "depends_on",
            "wave",
            _link_key("id").alias("link"),
            errors,
        )
    )


def _match_calls_to_results(call_refs: DataFrame) -> DataFrame:
    """Return the first call (``owner``) and first result (``answer``) for each call id in a conversation."""
    is_call_or_result = F.col("link.id").isNotNull() & F.col("needed").isNull()
    first_call, first_result = (
        F.min(F.when(is_call_or_result, F.col(name))) for name in ("call", "message")
    )
    links = call_refs.groupBy("link").agg(
        first_call.alias("owner"),
        first_result.alias("answer"),
        F.count("*").alias(N_ROWS),
    )
    return checkpoint(links)


def _message_entries(
    messages: DataFrame, anchor: Column, step: Column, *extra_cols: Column
) -> DataFrame:
    """Serialize messages as JSON transcript entries, each positioned at ``step`` after its ``anchor`` message."""

    def canonicalize_call(call: Column) -> Column:
        arguments = F.coalesce(
            F.try_parse_json(call["arguments"]), call["arguments"].cast("variant")
        )
        dependencies = F.when(
            F.size(call["depends_on"]) > 0,
            F.sort_array(F.array_distinct(call["depends_on"])),
        )
        fields = {
            "arguments": arguments,
            "depends_on": dependencies,
            "id": call["id"],
            "name": call["name"],
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    n_calls = F.coalesce(F.array_size(F.array_compact("tool_calls")), F.lit(0))
    calls = F.when(
        n_calls > 0,
        F.transform(sort_calls_topologically(F.col("tool_calls")), canonicalize_call),
    )
    message_json = F.to_json(
        F.struct(
            F.col("text").alias("content"),
            "role",
            "tool_call_id",
            calls.alias("tool_calls"),
        )
    )
    sort_cols = [anchor.alias("anchor"), step.alias("step"), "message"]
    entry = F.struct(*sort_cols, n_calls.alias("n_calls"), message_json.alias("json"))
    return messages.select(
        "conv_id", anchor.alias("anchor"), entry.alias("entry"), *extra_cols
    )


def _result_entries(results: DataFrame) -> DataFrame:
    has_call = F.col("owner").isNotNull()
    is_first_result = F.col("answer") == F.col("message")
    problems = _format_problems(
        "tool_call_id",
        orphan_result=~has_call,
        duplicate_result=has_call & ~is_first_result,
        result_before_call=is_first_result
        & (F.col("message.turn") < F.col("owner.message.turn")),
    )
    matched_call = F.when(is_first_result, F.col("owner"))
    return _message_entries(
        results,
        F.coalesce(matched_call["message"], "message"),
        F.coalesce(matched_call["step"], F.lit(-1)),
        problems,
    )


def _find_call_problems(call_refs: DataFrame) -> DataFrame:
    """Find problems with calls, given one row per call and one row per dependency (``needed``)."""
    is_call = F.col("needed").isNull()
    problems = _format_problems(
        "id",
        F.coalesce("faults", F.array()),
        duplicate_call_id=is_call & (F.col("owner") != F.col("call")),
        unanswered_call=is_call & F.col("answer").isNull(),
        dependency_cycle=F.col("wave") == _CYCLE_SENTINEL,
        unknown_dependency=~is_call & F.col("owner").isNull(),
        later_dependency=~is_call & (F.col("owner.message") > F.col("call.message")),
    )
    return call_refs.select(
        "conv_id", F.col("call.message").alias("anchor"), problems
    ).filter(F.size("problems") > 0)


def _format_problems(
    call_id_col: str, *extra_problems: Column, **conditions: Column
) -> Column:
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    return F.transform(
        F.concat(failed_checks, *extra_problems),
        lambda name: F.concat_ws(": ", call_id_col, name),
    ).alias("problems")


def _build_transcripts(
    entries: DataFrame, messages: DataFrame, turns_per_part: int
) -> DataFrame:
    def make_section_key(message_col: str) -> Column:
        part = F.expr(
            f"coalesce(nullif({message_col}.turn, {_MAX_TURN}), 0) div {turns_per_part}"
        )
        return F.struct("conv_id", part.alias("part"))

    section_sizes = messages.groupBy(make_section_key("message").alias("section")).agg(
        F.count("*").alias(N_ROWS)
    )
    oversized_sections = section_sizes.filter(F.col(N_ROWS) > turns_per_part)
    keyed_entries = lookup_join(
        entries.withColumn("section", make_section_key("anchor")),
        oversized_sections,
        "section",
    )
    piece = F.coalesce(
        F.pmod("anchor.content", F.ceil(F.col(N_ROWS) / turns_per_part)), F.lit(0)
    )
    aggregated = keyed_entries.groupBy("section", piece.alias("piece")).agg(
        F.sort_array(F.collect_set("entry")).alias("entries"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("problems")))).alias(
            "problems"
        ),
    )
    return aggregated.select(
        "section.*",
        "piece",
        F.size("entries").alias("n_messages"),
        F.aggregate("entries.n_calls", F.lit(0), lambda total, n: total + n).alias(
            "n_calls"
        ),
        F.size(F.filter("entries.step", lambda step: step >= 0)).alias("n_linked"),
        ((F.size("problems") == 0) & F.col("section.conv_id").isNotNull()).alias(
            "valid"
        ),
        "problems",
        F.concat(
            F.lit('{"messages":['), F.array_join("entries.json", ","), F.lit("]}")
        ).alias("transcript"),
    )
