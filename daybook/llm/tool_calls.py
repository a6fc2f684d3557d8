"""Format tool-use conversations: link calls to results, order and validate them, and emit JSON.

Each message is a row with `conv_id`, `turn`, `role` and `text`. For two roles, `text` is JSON:

    tool_call   {"id": "b", "name": "search", "arguments": {...}, "depends_on": ["a"]}
    tool        {"call_id": "b", "content": ...}

Call IDs are scoped to their conversation. No task has to hold an entire conversation, and no Python
code runs on the executors.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.json_schema import has_type, find_schema_violations
from daybook.llm.support.columns import bind_once, alias_columns
from daybook.llm.support.joins import lookup
from daybook.llm.support.numbering import (
    assign_group_row_numbers,
    compute_partition_offsets,
    sort_with_monotonic_id,
)
from daybook.llm.support.scratch import Scratch, materialize_result
from daybook.runtime import union_all

CALL, RESULT = "tool_call", "tool"

_CALL_KEY = ["chat", "call_id"]
_LINKED_COLUMNS = ["position", "role", "problems", "json"]
_MAX_TURN = 2**63 - 1


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return each message's `conv_id`, 0-based `position`, `role`, `problems` and canonical `json`.

    `tools` maps each tool name to the JSON Schema of its arguments. Messages are ordered by turn,
    except that a call is placed after its dependencies, and its results immediately follow it and
    inherit its tool name. The output JSON is compact with sorted keys. Arguments may be a
    JSON-encoded string, and missing arguments default to an empty object.

    Invalid messages are kept and flagged in `problems`: `malformed`, `unknown_tool`, schema
    violations (see `json_schema`), `duplicate_id` (the earliest call owns the ID), `unanswered`,
    `unknown_dependency`, `cyclic_dependency` (includes calls downstream of a cycle; these calls are
    not reordered) and `orphan_result`.

    Rows are deduplicated and extra columns are ignored. Null conversation IDs are grouped as one
    conversation, null turns sort last, a null role becomes `unknown` and null text becomes empty.
    Ties within a turn are broken by content. Text is never truncated, and empty input returns no
    rows.
    """
    is_call = F.col("role") == CALL
    is_result = F.col("role") == RESULT
    with Scratch(messages.sparkSession, "tool-calls") as scratch:
        parsed = scratch.table(_parse_messages(messages, tools), "messages")
        tool_messages = parsed.dropna(subset="call_id")
        calls = _order_calls_by_dependency(tool_messages, scratch)
        linked = lookup(tool_messages, calls, _CALL_KEY, "digest", "left")
        linked = linked.unionByName(
            parsed.filter(F.isnull("call_id")), allowMissingColumns=True
        )

        owner = F.col("owner")
        owns_id = (
            is_call & (owner.turn == F.col("turn")) & (owner.digest == F.col("digest"))
        )
        link_problems = _collect_flags(
            duplicate_id=is_call & ~owns_id,
            orphan_result=is_result & F.col("call_id").isNotNull() & owner.isNull(),
        )
        call_problems = F.when(owns_id, F.col("call_problems")).otherwise(F.array())
        uses_call_placement = owns_id | (is_result & owner.isNotNull())
        sort_keys = {
            "chat": F.col("chat"),
            "place": F.when(uses_call_placement, F.col("place")).otherwise(
                F.col("turn")
            ),
            "depth": F.when(uses_call_placement, F.col("depth")).otherwise(0),
            "call_id": F.col("call_id"),
            "is_result": is_result,
            "turn": F.col("turn"),
            "digest": F.col("digest"),
        }
        formatted = linked.select(
            *alias_columns(sort_keys),
            "role",
            F.sort_array(F.concat("problems", link_problems, call_problems)).alias(
                "problems"
            ),
            _message_json(
                F.when(is_result, owner["tool"]).otherwise(F.col("tool"))
            ).alias("json"),
        )
        sorted_messages = sort_with_monotonic_id(formatted, list(sort_keys), "position")
        materialized = materialize_result(
            sorted_messages.select("chat", *_LINKED_COLUMNS), "chats"
        )
    offsets = materialize_result(
        compute_partition_offsets(materialized, "chat", "position"), "chat-pieces"
    )
    numbered = assign_group_row_numbers(materialized, offsets, "chat", "position")
    return numbered.select("chat.conv_id", *_LINKED_COLUMNS)


def pack_conversations(linked: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """Aggregate `link_tool_calls` output into one `{"messages": [...]}` document per conversation.

    Conversations longer than `messages_per_part` are split into parts, numbered from 0, to bound
    row size.
    """
    part = F.floor(F.col("position") / messages_per_part).alias("part")
    ordered_json = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    return linked.groupBy("conv_id", part).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("role") == CALL).alias("n_calls"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("problems")))).alias(
            "problems"
        ),
        F.concat(
            F.lit('{"messages":['), F.array_join(ordered_json, ","), F.lit("]}")
        ).alias("json"),
    )


def _parse_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Deduplicate, parse and validate messages. Only well-formed tool messages get a `call_id`."""
    role = F.col("role")
    text = F.col("text")
    body = F.col("body")
    is_call = role == CALL
    is_tool_message = role.isin(CALL, RESULT)
    df = messages.select(
        F.struct("conv_id").alias("chat"),
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        F.coalesce(role, F.lit("unknown")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    df = df.distinct().withColumn(
        "body", F.when(is_tool_message, F.try_parse_json(text))
    )

    def get_field(name: str, data_type: str) -> Column:
        return F.try_variant_get(body, f"$.{name}", data_type)

    tool, call_id = F.col("tool"), F.col("call_id")
    df = df.withColumn("tool", F.when(is_call, get_field("name", "string")))
    declared_id = F.when(tool.isNotNull(), get_field("id", "string"))
    df = df.withColumn(
        "call_id", declared_id.when(~is_call, get_field("call_id", "string"))
    )
    well_formed = call_id.isNotNull()
    raw_args = F.coalesce(get_field("arguments", "variant"), F.parse_json(F.lit("{}")))
    decoded_args = F.when(
        has_type(raw_args, "string"), F.try_parse_json(raw_args.cast("string"))
    )
    df = df.withColumn(
        "arguments", F.when(is_call & well_formed, F.coalesce(decoded_args, raw_args))
    )

    problems = F.when(
        ~is_call | ~well_formed,
        _collect_flags(malformed=is_tool_message & ~well_formed),
    )
    for name, schema in tools.items():
        problems = problems.when(
            tool == name, find_schema_violations(F.col("arguments"), schema)
        )
    dependencies = F.sort_array(
        F.array_distinct(F.array_compact(get_field("depends_on", "array<string>")))
    )
    # Variants store their keys sorted, so the serialized JSON is canonical at every nesting level.
    result_json = F.when(~is_call, F.to_json(get_field("content", "variant")))
    return df.select(
        *_CALL_KEY,
        "turn",
        "role",
        F.xxhash64(role, text).alias("digest"),
        F.when(well_formed, tool).alias("tool"),
        F.to_json("arguments").alias("arguments"),
        bind_once(
            dependencies,
            lambda ids: F.when(is_call & well_formed & (F.size(ids) > 0), ids),
        ).alias("needs"),
        F.when(well_formed, result_json)
        .otherwise(_to_json_string(text))
        .alias("content"),
        problems.otherwise(F.lit(["unknown_tool"])).alias("problems"),
    )


def _order_calls_by_dependency(tool_messages: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the owning call (`owner`), `call_problems` and sort position for each call ID.

    `place` is the turn the call is assigned to, and `depth` is the length of the dependency chain
    that precedes it within that turn.
    """
    call = F.when(F.col("role") == CALL, F.struct("turn", "digest", "tool", "needs"))
    calls = tool_messages.groupBy(*_CALL_KEY).agg(
        F.min(call).alias("owner"), F.bool_or(F.col("role") == RESULT).alias("answered")
    )
    calls = scratch.table(calls.filter(F.col("owner").isNotNull()), "calls")
    edges = calls.select(*_CALL_KEY, F.explode("owner.needs").alias("needed"))
    known_ids = calls.select("chat", F.col("call_id").alias("needed"))
    dangling = lookup(edges, known_ids, ["chat", "needed"], "call_id", "anti")
    dangling = dangling.select(*_CALL_KEY, F.lit(True).alias("dangling")).distinct()

    placement = F.col("move")
    placed_calls = calls.join(
        _resolve_call_placements(calls, edges, scratch), _CALL_KEY
    )
    problems = _collect_flags(
        unanswered=~F.col("answered"),
        unknown_dependency=F.col("dangling"),
        cyclic_dependency=placement.cyclic,
    )
    ordered = placed_calls.join(dangling, _CALL_KEY, "left").select(
        *_CALL_KEY,
        F.col("owner").dropFields("needs").alias("owner"),
        problems.alias("call_problems"),
        F.when(~placement.cyclic, placement.turn)
        .otherwise(F.col("owner.turn"))
        .alias("place"),
        F.when(~placement.cyclic, placement.depth).otherwise(0).alias("depth"),
    )
    return scratch.table(ordered, "ordered-calls")


def _resolve_call_placements(
    calls: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute each call's placement (`move`): a `cyclic` flag, or else its `turn` and `depth`.

    Each call takes its last-placed dependency as its parent and is placed after its whole ancestor
    chain. A conversation is reprocessed only while one of its calls still precedes a dependency, so
    an already ordered log takes one pass, and calls with a single dependency each are resolved by
    the first parent selection.
    """
    last_dependency = F.col("last")
    out_of_order = F.col("early")
    initial_placement = _make_placement(F.lit(False), F.col("owner.turn"), F.lit(0))
    placements = calls.select(*_CALL_KEY, initial_placement.alias("move"))
    resolved = []
    while True:
        dependencies = placements.withColumnRenamed("call_id", "needed")
        dependencies = lookup(edges, dependencies, ["chat", "needed"], "call_id")
        parents = dependencies.groupBy(*_CALL_KEY).agg(
            F.max(F.struct("move", "needed")).alias("last")
        )
        precedes_dependency = _offset_placement(last_dependency.move, F.lit(1)) > F.col(
            "move"
        )
        parents = placements.join(parents, _CALL_KEY, "left")
        parents = parents.select(
            *_CALL_KEY, "move", "last.needed", precedes_dependency.alias("early")
        )
        parents = scratch.table(parents, "picks")
        if parents.filter(out_of_order).isEmpty():
            return union_all([*resolved, parents]).select(*_CALL_KEY, "move")
        unresolved_chats = scratch.table(
            parents.filter(out_of_order).select("chat").distinct(), "untidy-chats"
        )
        resolved.append(lookup(parents, unresolved_chats, ["chat"], "call_id", "anti"))
        placements = _resolve_dependency_chains(
            lookup(parents, unresolved_chats, ["chat"], "call_id", "semi"), scratch
        )


def _resolve_dependency_chains(parents: DataFrame, scratch: Scratch) -> DataFrame:
    """Place each call after its parent (`needed`) and all further ancestors, using pointer jumping.

    Each iteration doubles the `distance` a call has traversed. If no call reaches the root of its
    chain in an iteration, the remaining chains have no root and must lead into a cycle.
    """
    ancestor_id = F.col("needed")
    ancestor = F.col("ahead")
    distance = F.col("distance")
    chains = parents.select(
        *_CALL_KEY, "move", ancestor_id, F.lit(1).cast("long").alias("distance")
    )
    resolved, prev_num_pending = [], None
    while (num_pending := chains.filter(ancestor_id.isNotNull()).count()) not in (
        0,
        prev_num_pending,
    ):
        ancestors = union_all([*resolved, chains]).select(
            "chat",
            F.col("call_id").alias("needed"),
            F.struct("move", ancestor_id, distance).alias("ahead"),
        )
        resolved.append(chains.filter(ancestor_id.isNull()))
        jumped = lookup(
            chains.filter(ancestor_id.isNotNull()),
            ancestors,
            ["chat", "needed"],
            "call_id",
        )
        jumped = jumped.select(
            *_CALL_KEY,
            F.greatest("move", _offset_placement(ancestor.move, distance)).alias(
                "move"
            ),
            ancestor.needed.alias("needed"),
            (distance + ancestor.distance).alias("distance"),
        )
        chains = scratch.table(jumped, "chains")
        prev_num_pending = num_pending
    cyclic_placement = _make_placement(F.lit(True), F.lit(_MAX_TURN), F.lit(0))
    chains = chains.withColumn(
        "move", F.when(ancestor_id.isNull(), F.col("move")).otherwise(cyclic_placement)
    )
    return union_all([*resolved, chains]).select(*_CALL_KEY, "move")


def _make_placement(cyclic: Column, turn: Column, depth: Column) -> Column:
    """Build a sortable placement struct. Greater values come later, and cyclic ones sort last."""
    return F.struct(
        *alias_columns({"cyclic": cyclic, "turn": turn, "depth": depth.cast("long")})
    )


def _offset_placement(placement: Column, distance: Column) -> Column:
    """Add `distance` to a placement's depth. Calls downstream of a cycle share its placement."""
    return placement.withField(
        "depth", F.when(placement.cyclic, 0).otherwise(placement.depth + distance)
    )


def _collect_flags(**conditions: Column) -> Column:
    """Return an array with the names of the conditions that are true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _message_json(tool: Column) -> Column:
    """Serialize a message as a JSON object with sorted keys, omitting null fields."""
    is_call = F.col("role") == CALL
    call_id = _to_json_string(F.col("call_id"))
    fields = {
        "arguments": F.col("arguments"),
        "call_id": F.when(~is_call, call_id),
        "content": F.col("content"),
        "depends_on": F.to_json("needs"),
        "id": F.when(is_call, call_id),
        "name": _to_json_string(tool),
        "role": _to_json_string(F.col("role")),
    }
    pairs = (F.concat(F.lit(f'"{name}":'), value) for name, value in fields.items())
    return F.concat(F.lit("{"), F.concat_ws(",", *pairs), F.lit("}"))


def _to_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal, preserving nulls."""
    return F.when(text.isNotNull(), F.btrim(F.to_json(F.array(text)), F.lit("[]")))
