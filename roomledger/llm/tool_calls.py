"""Formatting tool calls of conversations: linked, ordered, validated, canonical.

An assistant message calls tools as ``{"tool_calls": [{"id", "name",
"arguments"}]}``, a tool message answers as ``{"tool_call_id", "content"}``.
An argument ``"$id"`` stands for the result of another call of the same
conversation. Everything runs on Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.functions.joins import broadcast_if, rows_at_most
from roomledger.llm.keep import keep
from roomledger.sources.sinks import new_run_dir, write_table

CALL = ["conv_id", "call_id"]
#: Type names of the schemas and what Spark calls such JSON values.
JSON_TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
    "object": "OBJECT.*", "array": "ARRAY.*",
}


def calls_of(messages: DataFrame) -> DataFrame:
    """The first call of each id in a conversation: turn, place in its message, name and arguments as JSON text."""
    shape = "tool_calls array<struct<id:string,name:string,arguments:string>>"
    call = F.posexplode(F.from_json("text", shape)["tool_calls"]).alias("place", "call")
    return (
        messages.filter("role = 'assistant'").select("conv_id", "turn", call).filter("call.id is not null")
        .groupBy("conv_id", F.col("call.id").alias("call_id"))
        .agg(F.min(F.struct("turn", "place", "call.name", "call.arguments")).alias("call"))
        .select(*CALL, "call.turn", "call.place", "call.name", "call.arguments")
    )


def results_of(messages: DataFrame) -> DataFrame:
    """The first result given for each id in a conversation."""
    result = F.from_json("text", "tool_call_id string, content string").alias("result")
    return (
        messages.filter("role = 'tool'").select("conv_id", "turn", result).filter("result.tool_call_id is not null")
        .groupBy("conv_id", F.col("result.tool_call_id").alias("call_id"))
        .agg(F.min(F.struct("turn", "result.content")).alias("result"))
        .select(*CALL, F.col("result.turn").alias("result_turn"), F.col("result.content").alias("result"))
    )


def call_levels(calls: DataFrame) -> DataFrame:
    """conv_id, call_id and level of the calls that turn order does not put after what they use.

    In most conversations every used result belongs to an earlier call, so the
    turns are an order already and no call is listed. In the others, calls that
    wait for nothing unfinished leave round by round; what never gets free
    waits in a circle and has level -1. Each round's calls go to the shared
    folder, so that plans stay as small in the last round as in the first.
    """
    spark = calls.sparkSession
    uses = F.explode(F.regexp_extract_all("arguments", F.lit(r'"\$([A-Za-z0-9_-]+)"'), F.lit(1))).alias("needs")
    known = calls.select("conv_id", F.col("call_id").alias("needs"), F.struct("turn", "place").alias("needed_at"))
    waiting = calls.select(*CALL, F.struct("turn", "place").alias("at"), uses).join(known, ["conv_id", "needs"])
    waiting = keep(waiting.select(*CALL, "needs", (F.col("needed_at") < F.col("at")).alias("back")).distinct(), "calls")
    mixed = waiting.filter("not back").select("conv_id").distinct()
    waiting = keep(waiting.join(mixed, "conv_id", "left_semi").drop("back"), "calls")
    folder, level, left = new_run_dir(spark, "call-levels"), 0, waiting.count()
    while left:
        level += 1
        unfinished = waiting.select("conv_id", F.col("call_id").alias("needs")).distinct()
        still = keep(waiting.join(unfinished, ["conv_id", "needs"], "left_semi"), "calls")
        before, left = left, still.count()
        stuck = left == before
        done = still if stuck else waiting.join(still, CALL, "left_anti")
        write_table(done.select(*CALL, F.lit(-1 if stuck else level).alias("level")).distinct(), f"{folder}/{level}")
        if stuck:
            break
        waiting = still
    levels = calls.select(*CALL, F.lit(0).alias("level"))
    return spark.read.schema(levels.schema).parquet(f"{folder}/*") if level else levels.limit(0)


def _type_fits(wanted: Column, found: Column) -> Column:
    fits = F.lit(False)
    for name, pattern in JSON_TYPES.items():
        fits = fits | ((wanted == name) & found.rlike(f"^({pattern})$"))
    return fits | found.isNull()


def link_tool_calls(messages: DataFrame, schemas: DataFrame, broadcast_rows: int = 10_000) -> DataFrame:
    """One row per tool call: conv_id, call_id, turn, place, level, status, problems, message.

    ``messages`` has conv_id, turn, role and text; ``schemas`` name, parameter,
    type and required. Sorted by level, turn and place (in its message), the
    calls of a conversation come after those whose results they use; level is
    0 wherever the turns alone are such an order. status is ok, no_result, no_call (a result alone),
    unknown_tool, invalid_arguments or circular; problems names the arguments
    at fault. message is the call with its result as JSON without spaces and
    with sorted keys. Texts that are null or no such JSON hold no call; of
    repeated ids the first counts; ids match within a conversation only, and
    rows without a conversation or id are left out. A ``"$id"`` that names an
    unknown call is an ordinary string.
    """
    messages = messages.select("conv_id", "turn", "role", "text").filter("conv_id is not null")
    calls = keep(calls_of(messages), "calls")
    tools = schemas.filter("name is not null and parameter is not null").groupBy("name").agg(
        F.map_from_entries(F.collect_set(F.struct("parameter", F.coalesce("type", F.lit("string"))))).alias("types"),
        F.collect_set(F.when(F.col("required"), F.col("parameter"))).alias("required"),
    )
    tools = broadcast_if(tools, rows_at_most([schemas], broadcast_rows))
    given = F.map_keys("given")
    wrong = F.filter(given, lambda k: ~F.when(
        F.try_element_at("given", k).startswith('"$'), True
    ).otherwise(_type_fits(F.try_element_at("types", k), F.try_element_at("found", k))))
    problems = F.array_sort(F.array_distinct(F.concat(
        F.array_except("required", given), F.array_except(given, F.map_keys("types")), wrong
    )))
    checked = (
        calls.join(tools, "name", "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
        .withColumn("values", F.from_json("arguments", "map<string,variant>"))
        .withColumn("found", F.transform_values("values", lambda _, v: F.schema_of_variant(v)))
        .withColumn("given", F.transform_values("values", lambda _, v: F.to_json(v)))
        .withColumn("problems", F.when(F.col("types").isNotNull() & F.col("parsed").isNotNull(), problems))
        .select(*CALL, "turn", "place", "name", "parsed", "problems", F.col("types").isNotNull().alias("known"))
    )
    linked = checked.join(results_of(messages), CALL, "full").join(call_levels(calls), CALL, "left")
    status = (
        F.when(F.col("turn").isNull() & F.col("known").isNull(), "no_call")
        .when(~F.col("known"), "unknown_tool")
        .when(F.col("problems").isNull() | (F.size("problems") > 0), "invalid_arguments")
        .when(F.col("level") == -1, "circular")
        .when(F.col("result_turn").isNull() & F.col("result").isNull(), "no_result")
        .otherwise("ok")
    )
    message = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", "result"))
    return linked.select(
        *CALL,
        F.coalesce("turn", "result_turn").alias("turn"),
        F.coalesce("place", F.lit(0)).alias("place"),
        F.coalesce("level", F.lit(0)).alias("level"),
        status.alias("status"),
        F.coalesce("problems", F.array().cast("array<string>")).alias("problems"),
        message.alias("message"),
    )
