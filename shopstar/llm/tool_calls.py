"""Link tool calls in conversations to their results and check them.

An assistant message calls tools when its text is
``{"tool_calls": [{"id": ..., "name": ..., "arguments": {...}}]}``; a message of
role ``tool`` answers one with ``{"tool_call_id": ..., "content": ...}``. Calls
and results are joined by conversation and identifier, put in an order in which
every call comes before its result, checked against the tools' parameters, and
written as canonical JSON: sorted keys, no white space. Built from DataFrame
functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _json_type(value: Column) -> Column:
    """The JSON Schema type of a variant: integer, number, string, boolean, array, object or null."""
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull() | (kind == "VOID"), "null").when(kind == "BIGINT", "integer")
            .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), "number").when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean").when(kind.startswith("ARRAY"), "array").otherwise("object"))


def tool_calls(messages: DataFrame) -> DataFrame:
    """One row per conversation and call identifier: the first such call, and how many there are."""
    shape = "tool_calls array<struct<id string, name string, arguments variant>>"
    calls = messages.where("role = 'assistant'").select("conv_id", "turn", F.posexplode(F.from_json("text", shape).tool_calls).alias("position", "call"))
    # Variants can't be compared or shuffled by value, so arguments travel as canonical text.
    calls = calls.select("conv_id", "call.id", F.struct("turn", "position", "call.name", F.to_json("call.arguments").alias("arguments")).alias("call"))
    return calls.where("id is not null").groupBy("conv_id", "id").agg(F.min("call").alias("call"), F.count("*").alias("n_calls"))


def tool_results(messages: DataFrame) -> DataFrame:
    """One row per conversation and answered identifier: the first result, and how many there are."""
    results = messages.where("role = 'tool'").select("conv_id", "turn", F.from_json("text", "tool_call_id string, content variant").alias("r"))
    results = results.select("conv_id", F.col("r.tool_call_id").alias("id"), F.struct("turn", F.to_json("r.content").alias("content")).alias("result"))
    return results.where("id is not null").groupBy("conv_id", "id").agg(F.min("result").alias("result"), F.count("*").alias("n_results"))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Every tool call with its result, problems and canonical JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``tools`` has
    a row per parameter: ``tool``, ``parameter``, ``type`` (as in JSON Schema)
    and ``required``. Returns ``conv_id``, ``id``, ``turn`` and ``position``
    (sorting by them puts each call before its result and before later calls),
    ``result_turn``, ``name``, ``n_calls``, ``n_results``, ``problems`` and
    ``json``.

    Problems are ``no call``, ``no result``, ``result before call``,
    ``repeated id``, ``unknown tool``, ``arguments are no object``,
    ``missing NAME``, ``unknown NAME`` and ``wrong type NAME``. Texts that are
    null, empty or other JSON call nothing. Rows without ``conv_id`` belong to
    no conversation and give no row. A result without a call is returned with
    its own turn.
    """
    parameters = tools.where("tool is not null and parameter is not null").groupBy("tool").agg(
        F.array_sort(F.collect_set(F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required")))).alias("parameters"))
    messages = messages.where("conv_id is not null")
    linked = tool_calls(messages).join(tool_results(messages), ["conv_id", "id"], "full")
    linked = linked.withColumn("name", F.col("call.name")).join(parameters, F.col("name") == F.col("tool"), "left")

    given = F.map_entries(F.from_json("call.arguments", "map<string, variant>"))
    linked = linked.withColumn("given", F.transform(given, lambda e: F.struct(e.key.alias("key"), _json_type(e.value).alias("type"))))
    flag = lambda wrong, text: F.when(wrong, F.array(F.lit(text))).otherwise(F.array().cast("array<string>"))
    called = F.col("call").isNotNull()
    is_object = F.coalesce(F.col("call.arguments").startswith("{"), F.lit(False))
    names = F.transform("parameters", lambda p: p.parameter)
    fits = lambda p, g: (p.type == g.type) | ((p.type == "number") & (g.type == "integer"))
    by_parameter = F.concat(
        F.transform(F.filter("parameters", lambda p: p.required & ~F.exists("given", lambda g: g.key == p.parameter)), lambda p: F.concat(F.lit("missing "), p.parameter)),
        F.transform(F.filter("given", lambda g: ~F.array_contains(names, g.key)), lambda g: F.concat(F.lit("unknown "), g.key)),
        F.transform(F.filter("given", lambda g: F.exists("parameters", lambda p: (p.parameter == g.key) & ~fits(p, g))), lambda g: F.concat(F.lit("wrong type "), g.key)))
    problems = F.concat(
        flag(~called, "no call"), flag(F.col("result").isNull(), "no result"),
        flag(F.col("result.turn") < F.col("call.turn"), "result before call"),
        flag((F.col("n_calls") > 1) | (F.col("n_results") > 1), "repeated id"),
        flag(called & F.col("tool").isNull(), "unknown tool"),
        flag(called & ~is_object, "arguments are no object"),
        F.when(called & is_object & F.col("tool").isNotNull(), by_parameter).otherwise(F.array().cast("array<string>")))
    # Keys in alphabetical order; arguments and content are canonical already.
    quoted = lambda text: F.to_json(F.to_variant_object(F.array(text)))
    text = lambda value: F.regexp_extract(quoted(value), r"(?s)^\[(.*)\]$", 1)
    json = F.concat(
        F.lit('{"arguments":'), F.coalesce("call.arguments", F.lit("null")), F.lit(',"content":'), F.coalesce("result.content", F.lit("null")),
        F.lit(',"id":'), text(F.col("id")), F.lit(',"name":'), text(F.col("name")), F.lit("}"))
    return linked.select(
        "conv_id", "id", F.coalesce("call.turn", "result.turn").alias("turn"), F.coalesce("call.position", F.lit(0)).alias("position"),
        F.col("result.turn").alias("result_turn"), "name", F.coalesce("n_calls", F.lit(0)).alias("n_calls"),
        F.coalesce("n_results", F.lit(0)).alias("n_results"), problems.alias("problems"), json.alias("json"))
