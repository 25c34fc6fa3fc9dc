"""Tool-call linking for chat data.

Assistant messages hold calls and tool messages hold results, both as JSON.
Calls are joined to their results by identifier, put in an order in which each
follows the call it builds on, checked against the tools' parameters, and
written as canonical JSON.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.llm.ordering import with_position
from fundspark.llm.recovery import checkpointed
from fundspark.llm.sizes import broadcast_if_small

CALLS = "struct<tool_calls:array<struct<id:string,name:string,after:string,arguments:string>>>"
RESULT = "struct<tool_call_id:string,content:variant>"
RESULT_TEXT = "struct<tool_call_id:string,content:string>"
BLOCK_TURNS = 4096


def link_tool_calls(messages: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call in ``messages`` (``conv_id``, ``turn``, ``role``, ``text``).

    An assistant's text may be ``{"tool_calls": [{"id", "name", "arguments",
    "after"}]}``, where ``after`` names a call that this one builds on; a tool's
    is ``{"tool_call_id", "content"}``. Other texts, null and broken JSON hold
    none. ``arguments`` may be an object or its JSON text. ``parameters`` lists
    the tools' parameters: ``tool``, ``parameter``, ``type`` (string, number,
    boolean, array or object) and ``required``; a tool without parameters has
    one row with a null ``parameter``.

    Columns: ``conv_id``, ``call_id``, ``turn``, ``name``; ``result_turn`` and
    ``n_results``, the first result and their number; ``status`` (``linked``,
    ``unanswered``, or ``early`` if no result follows the call); ``depth``, the
    number of calls it builds on, null if they form a circle; ``position``, a
    global order by conversation, depth and turn; ``errors``, sorted: ``unknown
    tool``, ``malformed arguments``, or ``missing``, ``unknown`` or ``mistyped``
    with the parameter's name; and ``json``, the call with its result, without
    blanks and with the keys of all objects sorted.

    Every call is kept, also where a conversation uses an id again or a message
    is repeated. A result belongs to the latest call with its id in an earlier
    turn, or to the first one if none is earlier; ``after`` means the latest
    such call up to its own turn. Calls without an id or a conversation count
    as unanswered. A call that builds on an unknown one starts a chain of its
    own. Arguments and results that are not valid JSON, such as objects that
    repeat a key, stand in ``json`` as their text.
    """
    called = messages.where("role = 'assistant'").select(
        "conv_id", "turn", F.explode(F.from_json(F.col("text"), CALLS)["tool_calls"]).alias("call")
    )
    calls = called.select(
        "conv_id", "turn", F.col("call.id").alias("call_id"), "call.name", "call.after",
        F.coalesce("call.arguments", F.lit("{}")).alias("arguments"),
    )
    calls = checkpointed(calls).withColumn("_call", F.monotonically_increasing_id())

    content = F.coalesce(
        F.to_json(F.from_json(F.col("text"), RESULT)["content"]), _quoted(F.from_json(F.col("text"), RESULT_TEXT)["content"])
    )
    results = messages.where("role = 'tool'").select(
        "conv_id", "turn", F.from_json(F.col("text"), RESULT_TEXT)["tool_call_id"].alias("call_id"), content.alias("content")
    )
    results = _with_owner(results, calls, own_turn=False)
    first = F.min(F.struct((F.col("turn") <= F.col("owner.turn")).alias("early"), "turn", "content")).alias("result")
    results = results.groupBy(F.col("owner._call").alias("_call")).agg(first, F.count("*").alias("n_results"))

    linked = _with_errors(calls, parameters).join(results, "_call", "left").join(_depths(calls), "_call", "left")
    status = F.when(F.col("result").isNull(), "unanswered").when(F.col("result.early"), "early").otherwise("linked")
    whole = F.struct(
        _parsed("arguments").alias("arguments"),
        F.col("call_id").alias("id"),
        "name",
        F.parse_json("result.content").alias("result"),
    )
    linked = linked.select(
        "conv_id",
        "call_id",
        "turn",
        "name",
        F.col("result.turn").alias("result_turn"),
        F.coalesce("n_results", F.lit(0)).alias("n_results"),
        status.alias("status"),
        "depth",
        "errors",
        F.to_json(whole).alias("json"),
    )
    return with_position(checkpointed(linked), "conv_id", "depth", "turn", "call_id")


def _quoted(text: Column) -> Column:
    """A text as a JSON string."""
    return F.to_json(text.cast("variant"))


def _parsed(name: str) -> Column:
    """A JSON text as a variant; a text that is not valid JSON as a string."""
    return F.coalesce(F.try_parse_json(name), F.col(name).cast("variant"))


def _with_owner(rows: DataFrame, calls: DataFrame, own_turn: bool) -> DataFrame:
    """The ``rows`` whose ``call_id`` was called in their conversation, with that call as ``owner``.

    Of several calls with the id, it is the latest before the row's turn
    (``own_turn``: up to it), or the first of all. Turns are looked through in
    blocks, so that an id used throughout a long conversation is shared out.
    """
    key = ["conv_id", "call_id"]
    named = calls.where("conv_id is not null and call_id is not null").select(*key, "turn", F.struct("turn", "_call").alias("owner"))
    asking = rows.where("conv_id is not null and call_id is not null").withColumn("_asks", F.lit(True))
    both = asking.unionByName(named, allowMissingColumns=True)
    both = both.withColumn("_block", F.floor(F.col("turn") / BLOCK_TURNS))
    blocks = both.groupBy(*key, "_block").agg(F.max("owner").alias("_last"), F.min("owner").alias("_first"))
    earlier = Window.partitionBy(*key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.max("_last").over(earlier)).drop("_last")
    firsts = blocks.groupBy(*key).agg(F.min("_first").alias("_first"))
    blocks = blocks.drop("_first").join(firsts, key).withColumn("_block", F.coalesce("_block", F.lit(-1)))

    order = F.col("_asks").isNotNull() if own_turn else F.col("_asks").isNull()
    inside = Window.partitionBy(*key, "_block").orderBy("turn", order).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_block", F.coalesce("_block", F.lit(-1))).withColumn("owner", F.max("owner").over(inside))
    found = found.where("_asks").join(blocks, [*key, "_block"])
    owner = F.coalesce("owner", "_before", "_first")
    return found.withColumn("owner", owner).where("owner is not null").select(*rows.columns, "owner")


def _depths(calls: DataFrame) -> DataFrame:
    """How many calls each builds on; each round doubles the steps looked back."""
    asking = calls.select("conv_id", "turn", F.col("after").alias("call_id"), "_call")
    parents = _with_owner(asking, calls, own_turn=True).select("_call", F.col("owner._call").alias("after"))
    steps = calls.select("_call").join(parents, "_call", "left")
    steps = checkpointed(steps.withColumn("depth", F.col("after").isNotNull().cast("bigint")))
    rounds = math.ceil(math.log2(max(2, steps.count()))) + 1
    for _ in range(rounds):
        if not steps.where("after is not null").limit(1).count():
            break
        above = steps.select(F.col("_call").alias("after"), F.col("after").alias("next"), F.col("depth").alias("more"))
        further = steps.where("after is not null").join(above, "after")
        further = further.select("_call", F.col("next").alias("after"), (F.col("depth") + F.col("more")).alias("depth"))
        steps = checkpointed(steps.where("after is null").unionByName(further))
    return steps.select("_call", F.when(F.col("after").isNull(), F.col("depth")).alias("depth"))


def _with_errors(calls: DataFrame, parameters: DataFrame) -> DataFrame:
    """``calls`` with the faults of their arguments."""
    tools = parameters.groupBy(F.col("tool").alias("name")).agg(
        F.collect_set(F.when(F.col("parameter").isNotNull(), F.struct("parameter", "type", "required"))).alias("declared")
    )
    given = F.from_json(F.to_json(F.try_parse_json("arguments")), "map<string,variant>")
    checked = calls.join(broadcast_if_small(tools), "name", "left").withColumn("_given", given)
    kind = lambda v: F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
    names = {"STRING": "string", "BIGINT": "number", "DECIMAL": "number", "DOUBLE": "number", "FLOAT": "number",
             "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}
    named = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    checked = checked.withColumn("_kinds", F.transform_values("_given", lambda _, v: named[kind(v)]))
    fault = F.transform(
        "declared",
        lambda p: F.when(F.col("_kinds")[p["parameter"]].isNull(), F.when(p["required"], F.concat(F.lit("missing "), p["parameter"])))
        .when(F.col("_kinds")[p["parameter"]] != p["type"], F.concat(F.lit("mistyped "), p["parameter"])),
    )
    declared = F.transform("declared", lambda p: p["parameter"])
    extra = F.transform(F.array_except(F.map_keys("_kinds"), declared), lambda k: F.concat(F.lit("unknown "), k))
    errors = (
        F.when(F.col("declared").isNull(), F.array(F.lit("unknown tool")))
        .when(F.col("_given").isNull(), F.array(F.lit("malformed arguments")))
        .otherwise(F.array_sort(F.array_compact(F.concat(fault, extra))))
    )
    return checked.withColumn("errors", errors).drop("declared", "_given", "_kinds")
