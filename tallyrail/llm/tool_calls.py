"""Link tool calls in chat turns to their results, validate them and serialise to canonical JSON.

Uses only built-in DataFrame functions. Shuffles are keyed by call or by message, never by
conversation, so even a very long conversation is distributed across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    inline,
    sha2,
    size,
    struct,
    to_json,
    unhex,
)

from tallyrail.llm.frames import WorkingTables, deduplicate_by_id
from tallyrail.operators.frames import union_all

TOOL_CALLS = (
    "array<struct<id: string, name: string, arguments: string, after: array<string>>>"
)

# Kahn's algorithm over the indices of one message's calls. Each pass appends the calls that depend
# on no unsorted call. Any calls left at the end are in a cycle or downstream of one.
_TOPOLOGICAL_SORT = """
    aggregate(
        tool_calls,
        named_struct(
            'placed', cast(array() as array<int>), 'left', transform(tool_calls, (call, i) -> i)
        ),
        (s, unused) -> aggregate(
            array(transform(s.left, i -> tool_calls[i].id)),
            s.left,
            (calls, ids) -> filter(calls, i -> arrays_overlap(tool_calls[i].after, ids)),
            waiting -> named_struct(
                'placed', concat(s.placed, array_except(s.left, waiting)), 'left', waiting
            )
        )
    )"""

# Validation traverses nodes ``n`` (path, value, rule), where value and rule are JSON variants.
# Each check evaluates the rule first, so the value is not read when there is no constraint.
_TYPES = """
    case left(to_json(n.value), 1)
        when '{' then array('object') when '[' then array('array') when '"' then array('string')
        when 't' then array('boolean') when 'f' then array('boolean') when 'n' then array('null')
        else if(try_cast(n.value as double) % 1 = 0, array('integer', 'number'), array('number'))
    end"""
_REQUIRED = "try_variant_get(n.rule, '$.required', 'array<string>')"
_NUMBER = "try_cast(to_json(n.value) as double)"
_MEMBERS = "try_cast(n.value as map<string, variant>)"
_PROPERTIES = "try_variant_get(n.rule, '$.properties', 'map<string, variant>')"
_ALLOWED_TYPES = """coalesce(
    try_variant_get(n.rule, '$.type', 'array<string>'),
    array(try_variant_get(n.rule, '$.type', 'string')))"""
_NODE_FAULTS = f"""
    transform(
        array_compact(array(
            if(to_json(n.rule) = 'false', 'not_allowed', null),
            if(not arrays_overlap({_ALLOWED_TYPES}, {_TYPES}), 'wrong_type', null),
            if(not exists(try_variant_get(n.rule, '$.enum', 'array<variant>'),
                    option -> to_json(option) = to_json(n.value)),
                'not_in_enum', null),
            if(try_variant_get(n.rule, '$.minimum', 'double') > {_NUMBER}, 'too_small', null),
            if(try_variant_get(n.rule, '$.maximum', 'double') < {_NUMBER}, 'too_large', null)
        )),
        fault -> concat(fault, ' ', n.path)
    ) || coalesce(
        transform(
            array_except({_REQUIRED}, map_keys({_MEMBERS})),
            name -> concat('missing ', n.path, '.', name)
        ),
        array()
    )"""
_CHILDREN = f"""
    filter(
        coalesce(
            transform(map_entries({_MEMBERS}), member -> named_struct(
                'path', concat(n.path, '.', member.key),
                'value', member.value,
                'rule', coalesce(
                    {_PROPERTIES}[member.key], try_variant_get(n.rule, '$.additionalProperties')
                )
            )),
            transform(try_cast(n.value as array<variant>), (item, i) -> named_struct(
                'path', concat(n.path, '[', i, ']'),
                'value', item,
                'rule', try_variant_get(n.rule, '$.items')
            )),
            array()
        ),
        child -> child.rule is not null
    )"""

# Traverse the arguments breadth-first, one nesting level per iteration.
_ARGUMENT_FAULTS = f"""
    aggregate(
        sequence(0, levels),
        named_struct(
            'open', array(named_struct('path', '$', 'value', parsed, 'rule', parameters)),
            'faults', cast(array() as array<string>)
        ),
        (s, level) -> named_struct(
            'open', flatten(transform(s.open, n -> {_CHILDREN})),
            'faults', s.faults || flatten(transform(s.open, n -> {_NODE_FAULTS}))
        ),
        s -> s.faults
    )"""


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Link tool calls to their results and validate them, returning one row per message.

    The output has conv_id, turn, role, ``json``, ``n_calls``, ``n_results`` and ``faults``.

    ``turns`` has conv_id, turn, role, text, ``tool_calls`` (see ``TOOL_CALLS``; ``after`` lists a
    call's dependencies) and ``tool_call_id``, which links a message with role ``tool`` to a call
    in the same conversation. ``tools`` has a ``name`` and its ``parameters`` as JSON Schema. The
    keywords type, enum, minimum, maximum, required, properties, additionalProperties and items are
    validated at any depth.

    Each matched result is nested in its call. A message's calls are sorted topologically, with
    ties kept in input order. ``json`` has sorted keys, no extra whitespace and no null fields.
    Sort by ``turn`` to reconstruct the transcript.

    Invalid records are flagged, not dropped. ``faults`` lists errors prefixed with the call id:
    ``no_id``, ``duplicate_id`` (the earliest call keeps the id), ``no_result``, ``cycle``,
    ``unknown_dependency`` (not in this message or an earlier turn), ``unknown_tool``,
    ``malformed_arguments`` and any schema violations. A result is matched only if it is the first
    for its id and does not precede the call. Otherwise it remains a separate message, flagged
    ``no_call``, ``before_call`` or ``duplicate_result``.

    Rows are deduplicated, and messages in the same turn are ordered by content hash. A null
    conv_id is treated as a regular conversation, and a null turn sorts first. Null and empty lists
    contain no calls, null arguments default to ``{}``, and text is never truncated. Empty ``turns``
    produce an empty result. Other columns are ignored.
    """
    content = turns.select(
        "conv_id",
        col("turn").cast("long"),
        *(col(name).cast("string") for name in ("role", "text", "tool_call_id")),
        coalesce(array_compact("tool_calls"), array())
        .cast(TOOL_CALLS)
        .alias("tool_calls"),
    )
    digest = unhex(sha2(to_json(struct(*content.columns)), 256))
    messages = content.withColumn("place", struct("turn", digest.alias("digest")))
    is_result = col("role").eqNullSafe("tool")
    has_calls = size("tool_calls") > 0
    results = messages.filter(is_result & ~has_calls)
    results = results.withColumn("link", expr(_call_join_key("tool_call_id")))
    plain_messages = messages.filter(~is_result & ~has_calls).withColumn(
        "faults", array()
    )

    # The downstream aggregations remove duplicate rows, which avoids a separate shuffle.
    calls = _explode_ordered_calls(messages.filter(has_calls))
    links = WorkingTables(turns.sparkSession, "tool-calls").save(
        "links", _match_calls_to_results(calls, results)
    )
    call_messages = _format_call_messages(
        _validate_calls(calls, links, tools),
        _find_unknown_dependencies(messages, links),
    )
    other_messages = union_all(
        map(
            _format_plain_messages,
            (plain_messages, _find_unmatched_results(results, links)),
        )
    )
    return call_messages.union(other_messages.distinct())


def _call_join_key(call_id: str) -> str:
    """Return SQL for a join key on conversation and call id, null only if the call id is null."""
    return f"if({call_id} is null, null, to_json(named_struct('c', conv_id, 'i', {call_id})))"


def _explode_ordered_calls(messages: DataFrame) -> DataFrame:
    """Explode calls in dependency order, indexed by ``step``. Only step 0 keeps the text."""
    scheduled = messages.withColumn("schedule", expr(_TOPOLOGICAL_SORT))
    ordered_calls_sql = (
        "transform(schedule.placed || schedule.left, i -> tool_calls[i])"
    )
    exploded = scheduled.selectExpr(
        *("conv_id", "place", "role", "text", "size(schedule.placed) as placed"),
        f"posexplode({ordered_calls_sql}) as (step, call)",
    )
    return exploded.selectExpr(
        *("conv_id", "place", "role", "step", "call.*", "step >= placed as is_stuck"),
        "if(step = 0, text, null) as text",
        f"{_call_join_key('call.id')} as link",
    )


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Join each id's first call to its first result. Pre-aggregating both sides avoids skew."""
    calls_by_id = calls.dropna(subset="link").groupBy("link")
    first_calls = calls_by_id.agg(expr("min(struct(place, step)) as owner"))
    results_by_id = results.dropna(subset="link").groupBy("link")
    first_results = results_by_id.agg(expr("min(struct(place, text)) as answer")).hint(
        "shuffle_hash"
    )
    linked = first_calls.join(first_results, "link", "left")
    is_answered_sql = (
        "answer is not null and struct(answer.place.turn) >= struct(owner.place.turn)"
    )
    return linked.withColumn("is_answered", expr(is_answered_sql))


def _parse_tool_schemas(tools: DataFrame) -> DataFrame:
    """Parse each tool's schema once. ``levels`` bounds its depth by counting opening braces."""
    valid_tools = tools.select("name", "parameters").filter(
        "try_parse_json(parameters) is not null"
    )
    return deduplicate_by_id(valid_tools).selectExpr(
        "name",
        "try_parse_json(parameters) as parameters",
        "regexp_count(parameters, '[{]') as levels",
    )


def _validate_calls(calls: DataFrame, links: DataFrame, tools: DataFrame) -> DataFrame:
    """Validate each call and add its ``result`` and ``faults``."""
    joined = calls.join(links, "link", "left").join(
        _parse_tool_schemas(tools), "name", "left"
    )
    parsed = joined.withColumns(
        {
            "parsed": expr("try_parse_json(coalesce(arguments, '{}'))"),
            "is_owner": expr("owner <=> struct(place, step)"),
        }
    )
    faults_sql = f"""
        array_compact(array(
            case when id is null then 'no_id' when not is_owner then 'duplicate_id'
                when not is_answered then 'no_result' end,
            if(is_stuck, 'cycle', null),
            if(parameters is null, 'unknown_tool', null),
            if(parsed is null, 'malformed_arguments', null)
        )) || coalesce(if(parsed is null, null, {_ARGUMENT_FAULTS}), array())"""
    result = expr("if(is_owner and is_answered, coalesce(answer.text, ''), null)")
    return parsed.withColumns({"faults": expr(faults_sql), "result": result})


def _find_unknown_dependencies(messages: DataFrame, links: DataFrame) -> DataFrame:
    calls = messages.select("conv_id", "place", "role", inline("tool_calls"))
    dependencies = calls.select(
        "conv_id", "place", "role", "id", explode("after").alias("needed")
    )
    joined = dependencies.withColumn("link", expr(_call_join_key("needed"))).join(
        links, "link", "left"
    )
    is_resolved = expr(
        "owner.place = place or struct(owner.place.turn) < struct(place.turn)"
    )
    unresolved = joined.filter(col("owner").isNull() | ~is_resolved)
    return unresolved.selectExpr(
        "conv_id", "place", "role", "id", "array('unknown_dependency') faults"
    )


def _format_call_messages(
    validated_calls: DataFrame, dependency_faults: DataFrame
) -> DataFrame:
    """Aggregate calls back into messages. Arguments that are not valid JSON are kept as strings."""
    entry_sql = "struct(step, text, after, arguments, id, name, result) as entry"
    rows = validated_calls.selectExpr(
        *dependency_faults.columns, entry_sql
    ).unionByName(dependency_faults, allowMissingColumns=True)
    prefixed_faults_sql = "transform(faults, fault -> concat_ws(': ', id, fault))"
    messages = rows.groupBy("conv_id", "place", "role").agg(
        expr("sort_array(collect_set(entry)) as entries"),
        expr(
            f"sort_array(array_distinct(flatten(collect_set({prefixed_faults_sql})))) as faults"
        ),
    )
    calls_sql = """transform(entries, call -> named_struct(
        'after', if(size(call.after) > 0, sort_array(array_distinct(call.after)), null),
        'arguments', coalesce(
            try_parse_json(coalesce(call.arguments, '{}')), cast(call.arguments as variant)
        ),
        'id', call.id, 'name', call.name, 'result', call.result
    ))"""
    return messages.selectExpr(
        *("conv_id", "place.turn", "role"),
        _to_json_sql(
            f"'content', entries[0].text, 'role', role, 'tool_calls', {calls_sql}"
        ),
        "size(entries) as n_calls",
        "size(array_compact(entries.result)) as n_results",
        "faults",
    )


def _find_unmatched_results(results: DataFrame, links: DataFrame) -> DataFrame:
    fault_sql = """case when owner is null then 'no_call' when answer.place != place
        then 'duplicate_result' when not is_answered then 'before_call' end"""
    flagged = results.join(links, "link", "left").withColumn("fault", expr(fault_sql))
    faults = expr("array(concat_ws(': ', tool_call_id, fault))")
    return flagged.filter("fault is not null").withColumn("faults", faults)


def _format_plain_messages(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(
        *("conv_id", "turn", "role"),
        _to_json_sql("'content', text, 'role', role, 'tool_call_id', tool_call_id"),
        *("0 as n_calls", "0 as n_results", "faults"),
    )


def _to_json_sql(fields: str) -> str:
    """Return SQL serialising ``fields`` to JSON. Pass them sorted; variants sort their own keys."""
    return f"to_json(named_struct({fields}), map('ignoreNullFields', 'true')) as json"
