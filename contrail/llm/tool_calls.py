"""Linking tool calls to their results and writing both as canonical JSON.

Assistants call tools and get results in later messages, out of order at
times, and a call may build on the result of an earlier one. Calls and results
are joined by identifier, each call gets the step at which it could run, its
arguments are checked against the tool's parameters, and the exchange is
written with sorted keys and no spare white space, so equal exchanges are equal
text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import stored

#: JSON types by name, and how Spark describes values of them.
JSON_TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
    "array": "ARRAY.*", "object": "OBJECT.*",
}


def _steps(calls: DataFrame) -> DataFrame:
    """The step of each call: 0 if it builds on no other, else one after the call it builds on.

    Every pass doubles the distance that a call looks back, so a chain of a
    thousand calls takes ten passes. Calls that wait for each other in a circle
    never settle and get no step.
    """
    ids = ["conv_id", "call_id"]
    known = calls.select(*ids, F.lit(True).alias("_known"))
    ahead = stored(
        calls.join(known.withColumnRenamed("call_id", "after"), ["conv_id", "after"], "left").select(
            *ids, F.when(F.col("_known"), F.col("after")).alias("_to"), F.when(F.col("_known"), 1).otherwise(0).cast("long").alias("step")
        ),
        "call-steps",
    )
    waiting, longest = ahead.where("_to IS NOT NULL").count(), 1
    total = waiting
    while waiting and longest <= total:
        back = ahead.select("conv_id", F.col("call_id").alias("_to"), F.col("_to").alias("_next"), F.col("step").alias("_more"))
        moved = ahead.join(back, ["conv_id", "_to"], "left")
        ahead = stored(
            moved.select(*ids, F.col("_next").alias("_to"), (F.col("step") + F.coalesce("_more", F.lit(0))).alias("step")),
            "call-steps",
        )
        waiting, longest = ahead.where("_to IS NOT NULL").count(), longest * 2
    return ahead.select(*ids, F.when(F.col("_to").isNull(), F.col("step")).alias("step"))


def _argument_problem(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, or null; ``parameters`` maps names to (type, required)."""
    given = F.from_json(arguments, "map<string,variant>")
    kinds = F.transform_values(given, lambda _, v: F.schema_of_variant(v))
    required = F.map_keys(F.map_filter(parameters, lambda _, p: p["required"]))
    allowed = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))
    fits = F.map_filter(
        kinds,
        lambda name, kind: F.rlike(kind, F.concat(F.lit("^("), F.coalesce(allowed[parameters[name]["type"]], F.lit("")), F.lit(")$"))),
    )
    return (
        F.when(F.try_parse_json(arguments).isNull() | given.isNull(), "arguments are no JSON object")
        .when(parameters.isNull(), "unknown tool")
        .when(F.size(F.array_except(required, F.map_keys(given))) > 0, "missing argument")
        .when(F.size(F.array_except(F.map_keys(given), F.map_keys(parameters))) > 0, "unknown argument")
        .when(F.size(fits) < F.size(given), "argument of a wrong type")
    )


def _occurrences(calls: DataFrame, results: DataFrame) -> DataFrame:
    """One row per use of an identifier, with its ``call``, its ``result`` and the number ``nth`` of the use.

    The uses of an identifier are told apart by turn. Calls and the results
    that follow them, up to the next call, belong together; where results are
    missing there, the latest calls have one. Results before the first call
    belong to the first ones.
    """
    ids = ["conv_id", "call_id"]
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    rows = calls.where(named).select(*ids, "turn", F.lit(0).alias("kind"), F.struct("turn", "name", "arguments", "after").alias("call"))
    rows = rows.unionByName(results.where(named).select(*ids, "turn", F.lit(1).alias("kind"), F.struct("turn", "content").alias("result")), True)
    of_id, is_call = Window.partitionBy(*ids), F.col("kind") == 0
    in_turn = of_id.orderBy("turn", "kind", "call", "result")
    before = in_turn.rowsBetween(Window.unboundedPreceding, -1)
    begins = is_call & (F.lag("kind").over(in_turn) == 1) & (F.min("kind").over(before) == 0)
    rows = rows.withColumn("_begins", F.coalesce(begins.cast("int"), F.lit(0)))
    for name, kind in (("_calls", 0), ("_results", 1)):
        rows = rows.withColumn(name, F.sum((F.col("kind") == kind).cast("int")).over(of_id))
    rows = rows.withColumn("_block", F.sum("_begins").over(in_turn.rowsBetween(Window.unboundedPreceding, 0)))
    in_block = Window.partitionBy(*ids, "_block")
    missing = F.greatest(F.lit(0), F.sum(1 - F.col("kind")).over(in_block) - F.sum("kind").over(in_block))
    place = F.row_number().over(Window.partitionBy(*ids, "_block", "kind").orderBy("turn", "call", "result"))
    rows = rows.withColumn("_place", place + F.when(is_call, 0).otherwise(missing))
    uses = rows.groupBy(*ids, "_block", "_place").agg(*(F.max(c).alias(c) for c in ("call", "result", "_calls", "_results")))
    return uses.withColumn("nth", F.row_number().over(of_id.orderBy("_block", "_place"))).drop("_block", "_place")


def _built_on(uses: DataFrame) -> DataFrame:
    """Each call as (conv_id, call_id, after), where both calls are named by identifier and number of the use.

    An identifier used several times means its latest call up to then, or else its first.
    """
    calls = uses.where("call IS NOT NULL").select("conv_id", "call_id", "nth", F.col("call.turn").alias("turn"), F.col("call.after").alias("after"))
    named = F.struct("call_id", "nth")
    there = calls.select("conv_id", F.col("call_id").alias("ref"), "turn", F.col("nth").alias("_nth"))
    asked = calls.select("conv_id", F.col("after").alias("ref"), "turn", named.alias("_call"))
    of_ref = Window.partitionBy("conv_id", "ref")
    by_turn = of_ref.orderBy(F.col("turn").cast("long"))
    latest = lambda end: F.max("_nth").over(by_turn.rangeBetween(Window.unboundedPreceding, end))
    use = F.coalesce(F.when(F.col("_call.call_id") == F.col("ref"), latest(-1)).otherwise(latest(0)), F.min("_nth").over(of_ref))
    found = there.unionByName(asked, True).withColumn("_use", use).where("_call IS NOT NULL")
    after = F.when(F.col("ref").isNotNull() & F.col("_use").isNotNull(), F.struct(F.col("ref").alias("call_id"), F.col("_use").alias("nth")))
    return found.select("conv_id", F.col("_call").alias("call_id"), after.alias("after"))


def link_tool_calls(calls: DataFrame, results: DataFrame, parameters: DataFrame) -> DataFrame:
    """One row per call of a conversation with its result, in the order conversation, step, turn.

    ``calls`` has conv_id, turn, call_id, name, arguments (JSON text) and
    ``after``, the call whose result it uses, or null. ``results`` has conv_id,
    turn, call_id and content. ``parameters`` has one row per tool and
    parameter: name, parameter, type and required.

    Returned are conv_id, call_id, step, call_turn, result_turn, name, a
    ``problem`` or null, and ``exchange``, the canonical JSON. Where an
    identifier is used again, every call and result is returned and says so,
    before any other problem it has; null identifiers
    cannot be linked and each row of theirs is returned on its own. Results
    without a call, calls without a result and circular chains are returned
    with their problem, never dropped.
    """
    ids = ["conv_id", "call_id"]
    tool = parameters.groupBy("name").agg(
        F.map_from_entries(F.array_distinct(F.collect_list(F.struct("parameter", F.struct("type", "required"))))).alias("_parameters")
    )

    uses = stored(_occurrences(calls, results), "tool-calls")
    steps = _steps(_built_on(uses)).select("conv_id", "call_id.*", "step")
    linked = uses.join(steps, [*ids, "nth"], "left").drop("nth")
    loose_calls = calls.where(F.col("call_id").isNull() | F.col("conv_id").isNull()).select(
        *ids, F.struct("turn", "name", "arguments", "after").alias("call"), F.lit(1).alias("_calls")
    )
    loose_results = results.where(F.col("call_id").isNull() | F.col("conv_id").isNull()).select(
        *ids, F.struct("turn", "content").alias("result"), F.lit(1).alias("_results")
    )
    rows = linked.unionByName(loose_calls, True).unionByName(loose_results, True)
    rows = rows.withColumn("name", F.col("call.name")).join(tool, "name", "left")
    problem = (
        F.when(F.col("conv_id").isNull() | F.col("call_id").isNull(), "no identifier")
        .when(F.col("call").isNull(), "result without a call")
        .when(F.col("step").isNull(), "circular chain")
        .otherwise(F.coalesce(
            _argument_problem(F.col("call.arguments"), F.col("_parameters")),
            F.when(F.col("result").isNull(), "call without a result"),
        ))
    )
    again = F.when((F.col("_calls") > 1) | (F.col("_results") > 1), "identifier used again")
    problem = F.nullif(F.concat_ws("; ", again, problem), F.lit(""))
    arguments = F.coalesce(F.to_json(F.try_parse_json("call.arguments")), F.to_json(F.struct(F.col("call.arguments").alias("text"))))
    exchange = F.to_json(F.try_parse_json(F.to_json(F.struct(
        F.col("call_id").alias("id"), "name", F.try_parse_json(arguments).alias("arguments"), F.col("result.content").alias("result"),
    ))))
    return rows.select(
        *ids, "step", F.col("call.turn").alias("call_turn"), F.col("result.turn").alias("result_turn"), "name",
        problem.alias("problem"), exchange.alias("exchange"),
    ).orderBy("conv_id", "step", "call_turn", "call_id")
