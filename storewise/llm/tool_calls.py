"""Linking the tool calls of conversations to their results.

Calls and results meet by conversation and identifier in a hash join. A call may
use the results of others, named in its arguments as ``{"$result": id}``; calls
are ordered so that each comes after those it uses. Arguments are checked against
the schema of the tool, and everything is written as canonical JSON: sorted keys,
no spare white space, numbers in one form.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storewise.catalog import materialize, scratch_dir

_KINDS = {
    "object": lambda x: isinstance(x, dict),
    "array": lambda x: isinstance(x, list),
    "string": lambda x: isinstance(x, str),
    "boolean": lambda x: isinstance(x, bool),
    "null": lambda x: x is None,
    "number": lambda x: isinstance(x, int | float) and not isinstance(x, bool),
    "integer": lambda x: isinstance(x, int) and not isinstance(x, bool) or isinstance(x, float) and x.is_integer(),
}


def _one_form(value: object) -> object:
    """Whole numbers without a fraction; numbers that JSON can't hold are refused."""
    if isinstance(value, float):
        if not math.isfinite(value):
            raise ValueError("not a JSON number")
        return int(value) if value.is_integer() and abs(value) < 2**53 else value
    if isinstance(value, dict):
        return {key: _one_form(item) for key, item in value.items()}
    return [_one_form(item) for item in value] if isinstance(value, list) else value


def canonical_json(value: object) -> str:
    return json.dumps(_one_form(value), sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def used_results(value: object) -> list[str]:
    """Identifiers of the calls whose results ``value`` uses."""
    if isinstance(value, dict):
        if set(value) == {"$result"}:
            return [str(value["$result"])]
        value = list(value.values())
    return sorted({used for item in value for used in used_results(item)}) if isinstance(value, list) else []


def schema_errors(value: object, schema: dict, path: str = "$") -> list[str]:
    """What is wrong with ``value`` under a JSON schema: type, enum, required, properties, additionalProperties, items, minimum, maximum.

    The result of another call may stand for a value of any type.
    """
    if isinstance(value, dict) and set(value) == {"$result"}:
        return []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_KINDS[kind](value) for kind in kinds):
        return [f"{path}: expected {' or '.join(kinds)}"]
    found = [f"{path}: not an allowed value"] if "enum" in schema and value not in schema["enum"] else []
    if _KINDS["number"](value):
        if value < schema.get("minimum", value):
            found.append(f"{path}: below {schema['minimum']}")
        if value > schema.get("maximum", value):
            found.append(f"{path}: above {schema['maximum']}")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        found += [f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                found += schema_errors(value[name], known[name], f"{path}.{name}")
            elif schema.get("additionalProperties", True) is False:
                found.append(f"{path}.{name}: unknown")
    if isinstance(value, list) and "items" in schema:
        found += [error for place, item in enumerate(value) for error in schema_errors(item, schema["items"], f"{path}[{place}]")]
    return found


def check_arguments(calls: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Add ``arguments`` in canonical form, ``errors`` and ``uses`` to each call."""

    def check(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for tools, arguments in batches:
            rows = []
            for tool, text in zip(tools, arguments, strict=True):
                try:
                    value = json.loads(text or "{}")
                    written = canonical_json(value)
                    # Half a surrogate pair can be escaped in JSON, but is no text.
                    written.encode()
                except (ValueError, RecursionError):
                    rows.append((None, ["$: not valid JSON"], []))
                    continue
                errors = schema_errors(value, schemas[tool]) if tool in schemas else ["$: unknown tool"]
                rows.append((written, errors, used_results(value)))
            yield pd.DataFrame(rows, columns=["arguments", "errors", "uses"])

    checked = F.pandas_udf(check, "arguments string, errors array<string>, uses array<string>")("tool", "arguments")
    return calls.withColumn("checked", checked).select("conv_id", "turn", "call_id", "tool", "nth", "checked.*")


def dependency_levels(calls: DataFrame) -> DataFrame:
    """How many calls must come before each one in a row: ``conv_id``, ``call_id``, ``level``.

    Each round takes the calls whose used ones all have a level. The others look
    ahead: where a used call itself uses a single one, they go on to that, one
    step further off. So a chain of any length takes a number of rounds that
    grows with its logarithm. Calls that use unknown ones, or each other in a
    circle, get no row.
    """
    spark, keys = calls.sparkSession, ["conv_id", "call_id"]
    needs = materialize(calls.select(*keys, F.explode("uses").alias("used"), F.lit(1).alias("steps")).distinct(), "call-uses")
    path = scratch_dir(spark, "call-levels")
    done = calls.where(F.size("uses") == 0).select(*keys, F.lit(0).alias("level"))
    while True:
        done.write.mode("append").parquet(path)
        known = spark.read.parquet(path).select("conv_id", F.col("call_id").alias("used"), "level")
        seen = materialize(needs.join(known, ["conv_id", "used"], "left"), "call-uses")
        level = (F.max(F.col("level") + F.col("steps"))).alias("level")
        done = seen.groupBy(*keys).agg(level, F.count_if(F.col("level").isNull()).alias("open")).where("open = 0").select(*keys, "level")
        done = materialize(done, "call-levels")
        if done.isEmpty():
            return spark.read.parquet(path)
        single = seen.groupBy(*keys).agg(F.count("*").alias("n"), F.min("used").alias("next"), F.min("steps").alias("further")).where("n = 1")
        single = single.select("conv_id", F.col("call_id").alias("used"), "next", "further")
        ahead = seen.join(done, keys, "left_anti").join(single, ["conv_id", "used"], "left")
        steps = F.max(F.col("steps") + F.coalesce("further", F.lit(0))).alias("steps")
        needs = materialize(ahead.groupBy(*keys, F.coalesce("next", "used").alias("used")).agg(steps), "call-uses")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call, and per result without one, with its place in the conversation's order and its canonical record.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``tool`` and ``arguments``
    (JSON text; null or empty for none), ``results`` has ``conv_id``, ``turn``,
    ``call_id`` and ``content``; other columns are ignored. Of calls with the same
    identifier in a conversation, the earliest is linked, to the earliest result.
    Rows without a conversation or identifier are left out. ``status`` is ``linked``,
    ``invalid`` (arguments break the schema), ``unordered`` (uses an unknown
    call or, through others, itself), ``unanswered``, ``repeated`` (an earlier call has the
    identifier) or ``orphaned`` (a result whose call is unknown). ``position``
    counts from 0 and is null for the last two and for unordered calls.
    """
    keys = ["conv_id", "call_id"]
    identified = "conv_id is not null and call_id is not null"
    earliest = Window.partitionBy(*keys).orderBy("turn", "tool", "arguments")
    numbered = calls.where(identified).select(*keys, "turn", "tool", "arguments", F.row_number().over(earliest).alias("nth"))
    checked = materialize(check_arguments(numbered, schemas), "tool-calls")
    first = checked.where("nth = 1")
    results = results.where(identified).select(*keys, "turn", "content")
    answers = results.groupBy(*keys).agg(F.min(F.struct("turn", "content")).alias("first")).select(*keys, F.col("first.content").alias("result"), F.lit(True).alias("answered"))
    linked = first.join(dependency_levels(first), keys, "left").join(answers, keys, "left")
    # Only the calls of one level and turn are ranked together; what comes before is added up.
    placed = linked.where("level is not null").groupBy("conv_id", "level", "turn").agg(F.count("*").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("level", "turn").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("conv_id", "level", "turn", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    beside = Window.partitionBy("conv_id", "level", "turn").orderBy("call_id")
    linked = linked.withColumn("beside", F.row_number().over(beside) - 1).join(placed, ["conv_id", "level", "turn"], "left")
    status = F.when(F.size("errors") > 0, "invalid").when(F.col("level").isNull(), "unordered").when(F.col("answered").isNull(), "unanswered").otherwise("linked")
    position = (F.col("earlier") + F.col("beside")).alias("position")
    columns = [*keys, "turn", "tool", "position", "status", "errors", "arguments", "result"]
    repeated = checked.where("nth > 1").select("*", F.lit("repeated").alias("status"))
    orphaned = results.join(first.select(*keys), keys, "left_anti").select(*keys, "turn", F.col("content").alias("result"), F.lit("orphaned").alias("status"), F.array().cast("array<string>").alias("errors"))
    every = linked.select("*", position, status.alias("status")).select(columns)
    for others in (repeated, orphaned):
        every = every.unionByName(others.select([c for c in columns if c in others.columns]), allowMissingColumns=True)

    def record(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            rows = zip(*columns, strict=True)
            yield pd.Series([canonical_json({"id": i, "name": t, "arguments": json.loads(a) if a else None, "result": r}) for i, t, a, r in rows], dtype=object)

    written = F.pandas_udf(record, "string")("call_id", "tool", "arguments", "result")
    return every.select(*columns[:-2], written.alias("record"))
