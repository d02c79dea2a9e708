"""Linking tool calls with their results in chats, in an order that respects what depends on what.

Calls and results meet in a hash join on the conversation and the call's
identifier. A call may name the call whose result it builds on; its depth below
a call without such a parent gives a topological order. Depths come from pointer
jumping: each round doubles how far every call looks up, so the rounds grow with
the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precis.llm.common import stored

KEYS = ["conv_id", "call_id"]


def canonical_json(text: str | Column) -> Column:
    """The same JSON value without optional white space and with sorted keys; null if it isn't JSON."""
    return F.to_json(F.try_parse_json(text))


def call_depths(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, depth)`` of calls ``(conv_id, call_id, parent_id)`` with unique keys.

    Calls without a parent, or whose parent isn't there, have depth 0. Calls on
    or below a circle of parents have a null depth.
    """
    known = calls.select("conv_id", F.col("call_id").alias("above"), F.lit(1).alias("hop"))
    start = calls.select(*KEYS, F.col("parent_id").alias("above")).join(known, ["conv_id", "above"], "left")
    paths = stored(
        start.select(*KEYS, F.when(F.col("hop") == 1, F.col("above")).alias("above"), F.coalesce("hop", F.lit(0)).alias("depth")),
        "call-depths",
    )
    reach, total = 1, paths.count()
    while reach < total and not paths.where("above is not null").isEmpty():
        further = paths.select("conv_id", F.col("call_id").alias("above"), F.col("above").alias("next"), F.col("depth").alias("more"))
        moving = paths.where("above is not null").join(further, ["conv_id", "above"])
        paths = stored(
            paths.where("above is null").union(
                moving.select(*KEYS, F.col("next").alias("above"), (F.col("depth") + F.col("more")).cast("int"))
            ),
            "call-depths",
        )
        reach *= 2
    return paths.select(*KEYS, F.when(F.col("above").isNull(), F.col("depth")).alias("depth"))


def argument_errors(arguments: Column, parameters: Column, required: Column) -> Column:
    """What is wrong with a call's arguments: ``missing x``, ``unknown x`` or ``type x``, by name.

    ``arguments`` is a variant, ``parameters`` maps names to JSON types and
    ``required`` lists names. Whole numbers count as numbers; null fits no type.
    """
    given = F.try_variant_get(arguments, "$", "map<string, variant>")
    kinds = F.transform_values(given, lambda _, value: json_type(F.schema_of_variant(value)))
    names = F.map_keys(kinds)
    wrong = F.filter(
        names,
        lambda name: F.map_contains_key(parameters, name)
        & (kinds[name] != parameters[name])
        & ~((kinds[name] == "integer") & (parameters[name] == "number")),
    )
    found = F.concat(
        F.transform(F.array_except(required, names), lambda name: F.concat(F.lit("missing "), name)),
        F.transform(F.array_except(names, F.map_keys(parameters)), lambda name: F.concat(F.lit("unknown "), name)),
        F.transform(wrong, lambda name: F.concat(F.lit("type "), name)),
    )
    return F.when(given.isNull(), F.array(F.lit("not a JSON object"))).otherwise(F.array_sort(found))


def json_type(kind: Column) -> Column:
    """JSON's name for the type of a variant value."""
    return (
        F.when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind == "BIGINT", "integer")
        .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), "number")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .otherwise("null")
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each call and for each result without a call, in topological order.

    ``calls`` has ``(conv_id, call_id, parent_id, turn, name, arguments)`` with the
    arguments as JSON text, ``results`` has ``(conv_id, call_id, turn, content)``
    and ``tools`` has ``(name, parameters map<name, JSON type>, required array)``.

    Columns: ``conv_id``, ``depth``, ``turn``, ``call_id``, ``name``, ``status``
    (``answered``, ``pending``, or ``orphan`` for a result without a call),
    ``errors`` and ``message``, the linked pair as canonical JSON. Rows are
    sorted by the first four, so a call comes after those it builds on; calls in
    a circle have no depth and come first. Of calls or results that share an
    identifier within a conversation the earliest counts. Rows without a
    conversation or an identifier can't be linked and are left out.
    """
    usable = "conv_id is not null and call_id is not null"
    asked = ["turn", "name", "arguments", "parent_id"]
    once = calls.where(usable).groupBy(*KEYS).agg(F.min(F.struct(*asked)).alias("call"))
    once = stored(once.select(*KEYS, *[F.col(f"call.{c}").alias(c) for c in asked]), "calls")
    answers = results.where(usable).groupBy(*KEYS).agg(F.min(F.struct("turn", "content")).alias("answer"))
    schemas = tools.groupBy("name").agg(F.min_by(F.struct("parameters", "required"), F.to_json("parameters")).alias("schema"))

    ordered = once.join(call_depths(once), KEYS)
    checked = ordered.join(schemas, "name", "left").select(
        *KEYS,
        "depth",
        "turn",
        "name",
        F.lit(True).alias("called"),
        F.coalesce(canonical_json("arguments"), F.to_json(F.struct("arguments"))).alias("arguments"),
        F.when(F.col("schema").isNull(), F.array(F.lit("unknown tool")))
        .otherwise(argument_errors(F.try_parse_json("arguments"), F.col("schema.parameters"), F.col("schema.required")))
        .alias("errors"),
    )
    linked = checked.join(answers, KEYS, "full")
    status = F.when(F.col("called").isNull(), "orphan").when(F.col("answer").isNull(), "pending").otherwise("answered")
    message = F.struct(
        F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("answer.content").alias("result")
    )
    return linked.select(
        "conv_id",
        "depth",
        F.coalesce("turn", "answer.turn").alias("turn"),
        "call_id",
        "name",
        status.alias("status"),
        F.coalesce("errors", F.array().cast("array<string>")).alias("errors"),
        canonical_json(F.to_json(message)).alias("message"),
    ).orderBy("conv_id", "depth", "turn", "call_id")
