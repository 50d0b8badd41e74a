"""Chat transcripts with tool use as canonical JSON lines.

Messages, tool calls and tool results arrive as separate tables, results often
out of order.  Calls and results are linked by a hash join on the call's id,
every result is placed right after its call, arguments are checked against the
tools' parameters, and each line is written as canonical JSON: sorted keys, no
spaces, equal values in equal bytes.

The result has one row per line with the keys that order a conversation, not
one row per conversation, so a conversation of any length needs no task of its
own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: JSON types that a parameter may ask for, and the Spark types a value of theirs is read as.
TYPES = {
    "string": "^STRING$",
    "integer": "^BIGINT$",
    "number": "^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$",
    "boolean": "^BOOLEAN$",
    "array": "^ARRAY.*",
    "object": "^OBJECT.*",
}


def canonical(json: Column) -> Column:
    """A JSON text with sorted keys and no spaces; null if it is not valid JSON."""
    return F.to_json(F.try_parse_json(json))


def faults_of(arguments: str, parameters: str) -> Column:
    """What is wrong with a call's arguments, as an array of texts in the parameters' order."""
    given = f"cast(try_parse_json({arguments}) as map<string, variant>)"
    is_object = F.expr(f"schema_of_variant(try_parse_json({arguments})) like 'OBJECT%'")
    fits = " or ".join(
        f"(p.type = '{name}' and schema_of_variant(element_at(given, p.name)) rlike '{pattern}')" for name, pattern in TYPES.items()
    )
    checked = F.expr(
        f"""transform({parameters}, p -> case
            when not map_contains_key(given, p.name) then if(p.required, concat('missing ', p.name), null)
            when not ({fits}) then concat('wrong type ', p.name) end)""".replace("given", f"({given})")
    )
    unknown = F.expr(
        f"""transform(array_sort(filter(map_keys({given}), k -> not exists({parameters}, p -> p.name = k))), k -> concat('unknown ', k))"""
    )
    return (
        F.when(F.col(parameters).isNull(), F.array(F.lit("unknown tool")))
        .when(~F.coalesce(is_object, F.lit(False)), F.array(F.lit("arguments are not an object")))
        .otherwise(F.filter(F.concat(checked, unknown), lambda fault: fault.isNotNull()))
    )


def format_chat(messages: DataFrame, calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """``conv_id, turn, call_id, step, line, faults``: the lines of all conversations.

    Sorted by turn, call_id and step, a conversation's lines stand in a
    topological order: a message, then each of its calls followed by that
    call's results, whenever these arrived.

    * ``messages``: conv_id, turn, role, text
    * ``calls``: conv_id, turn, call_id, tool, arguments (JSON text)
    * ``results``: conv_id, call_id, content
    * ``tools``: tool, parameters (array of name, type, required)

    ``faults`` is null for messages.  A call lists what is wrong with its
    arguments; arguments that are not JSON are kept as a JSON string.  Of calls
    that repeat an id in a conversation the first by turn is linked; a call with
    another one of its id at an earlier or the same turn says so.  Results without a call come after the conversation's last turn
    with a fault.  Null text is written as JSON null; other columns are not read.
    """
    said = messages.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.lit(None).cast("string").alias("call_id"),
        F.lit(0).alias("step"),
        canonical(F.to_json(F.struct(F.col("text").alias("content"), "role"), {"ignoreNullFields": "false"})).alias("line"),
        F.lit(None).cast("array<string>").alias("faults"),
    )
    # One row for each call id, made before the join: repeated ids do not multiply results.
    by_turn = calls.groupBy("conv_id", "call_id", F.col("turn").cast("long").alias("turn")).agg(F.count("*").alias("n"))
    place = by_turn.groupBy("conv_id", "call_id").agg(
        F.min("turn").alias("first_turn"), F.min(F.struct("turn", "n"))["n"].alias("at_first"), F.sum("n").alias("calls")
    )
    repeated = place.filter("calls > 1").select("conv_id", "call_id", "first_turn", "at_first")
    again = (F.col("turn") > F.col("first_turn")) | (F.col("at_first") > 1)
    known = tools.groupBy("tool").agg(F.first("parameters").alias("parameters"))
    arguments = F.coalesce(F.try_parse_json("arguments"), F.to_variant_object(F.struct(F.col("arguments").alias("text"))))
    asked = (
        calls.select("conv_id", F.col("turn").cast("long").alias("turn"), "call_id", "tool", "arguments")
        .join(known, "tool", "left")
        .join(repeated, ["conv_id", "call_id"], "left")
        .select(
            "conv_id",
            "turn",
            "call_id",
            F.lit(1).alias("step"),
            canonical(
                F.concat(
                    F.lit('{"arguments":'), F.coalesce(F.to_json(arguments), F.lit("null")),
                    F.lit(',"role":"tool_call",'),
                    F.substr(F.to_json(F.struct(F.col("call_id").alias("id"), "tool"), {"ignoreNullFields": "false"}), F.lit(2)),
                )
            ).alias("line"),
            F.concat(
                faults_of("arguments", "parameters"), F.when(again, F.array(F.lit("repeated id"))).otherwise(F.array().cast("array<string>"))
            ).alias("faults"),
        )
    )
    answered = (
        results.select("conv_id", "call_id", "content")
        .join(place, ["conv_id", "call_id"], "left")
        .select(
            "conv_id",
            F.col("first_turn").alias("turn"),
            "call_id",
            F.lit(2).alias("step"),
            canonical(
                F.to_json(F.struct("content", F.col("call_id").alias("id"), F.lit("tool_result").alias("role")), {"ignoreNullFields": "false"})
            ).alias("line"),
            F.when(F.col("first_turn").isNull(), F.array(F.lit("no such call"))).otherwise(F.array().cast("array<string>")).alias("faults"),
        )
    )
    return said.unionByName(asked).unionByName(answered)
