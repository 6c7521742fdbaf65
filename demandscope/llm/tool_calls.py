"""Linking tool calls with their results in chat data.

An assistant's message may call tools, and each result comes back in a message of its own, in any order.
Calls and results are joined by conversation and identifier.  Every result
is then placed right after its call, calls whose arguments name the result of another call come after that
one, arguments are checked against the tool's schema, and all is written as canonical JSON.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from graphlib import CycleError, TopologicalSorter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Arguments name another call's result as ${identifier}.
REFERENCE = re.compile(r"\$\{([^}]+)\}")
# The Python types of JSON schema's type names; a bool is no number.
TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
CALL = "struct<step:int,id:string,name:string,arguments:string,problem:string>"


def canonical(value: Any) -> str:
    """JSON with sorted keys, no spare blanks and characters as they are: equal values give equal texts.

    NaN and infinite numbers are no JSON and raise `ValueError`.
    """
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def problem(value: Any, schema: dict, path: str = "arguments") -> str | None:
    """The first way in which `value` breaks a JSON schema (type, enum, properties, required, items), or None."""
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES.get(k, ())) and (k == "boolean" or not isinstance(value, bool)) for k in kinds):
        return f"{path} is no {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{path} is none of the allowed values"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{path}.{name} is missing"
        for name in sorted(value):
            if name not in known and schema.get("additionalProperties") is False:
                return f"{path}.{name} is unknown"
            if found := problem(value[name], known.get(name, {}), f"{path}.{name}"):
                return found
    if isinstance(value, list):
        return next((found for i, v in enumerate(value) if (found := problem(v, schema.get("items", {}), f"{path}[{i}]"))), None)
    return None


def order_calls(calls: list[dict], schemas: dict[str, dict]) -> list[dict]:
    """A message's calls in an order in which all results are there when needed, each checked and canonical.

    Among calls that may go next the first given goes first.  Calls that wait for each other keep their order.
    """
    places = {c["id"]: i for i, c in reversed(list(enumerate(calls)))}
    needs = {i: {places[r] for r in REFERENCE.findall(c["arguments"] or "") if r in places} for i, c in enumerate(calls)}
    sorter, order, circular = TopologicalSorter(needs), [], False
    try:
        sorter.prepare()
    except CycleError:
        circular, order = True, list(range(len(calls)))
    while not circular and sorter.is_active():
        ready = sorted(sorter.get_ready())
        order += ready
        sorter.done(*ready)
    out = []
    for step, i in enumerate(order):
        call = calls[i]
        try:
            arguments = json.loads(call["arguments"] or "")
            found = problem(arguments, schemas[call["name"]]) if call["name"] in schemas else "unknown tool"
            text = canonical(arguments)
        except ValueError:
            found, text = "arguments are no JSON", call["arguments"]
        except RecursionError:
            found, text = "arguments are nested too deeply", call["arguments"]
        out.append({"step": step, "id": call["id"], "name": call["name"], "arguments": text, "problem": "calls wait for each other" if circular else found})
    return out


def _ordered(schemas: dict[str, dict]) -> Callable[[Column], Column]:
    @F.arrow_udf(f"array<{CALL}>")
    def ordered(calls: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("step", pa.int32()), *((n, pa.string()) for n in ("id", "name", "arguments", "problem"))]))
        return pa.array([order_calls([c for c in message or () if c], schemas) for message in calls.to_pylist()], kind)

    return ordered


def link_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per message, call and result, in reading order by `conv_id`, `turn`, `step`, `part`.

    `messages` has `conv_id`, `turn`, `role`, `text`, `calls` (array of `id`, `name`, `arguments` as JSON text)
    and, on results, `call_id`.  `schemas` holds a JSON schema for each tool.  `kind` is message, call or result;
    `linked` tells whether a call has a result or a result its call, `problem` what is wrong with a
    call, and `json` is the canonical JSON.  A result takes turn and step from its call; without one it
    stays at its own turn.  If an identifier repeats in a conversation, its first call (by turn and step) is the one that
    results belong to; repeated results all stay.  Null texts are written as null.  Identifiers that are null link nothing.
    Long texts stay whole, other columns are not read, and without messages there are no rows.
    """
    given = messages.select("conv_id", "turn", "role", "text", "calls", "call_id")
    plain = given.where(F.col("call_id").isNull() & ((F.col("role") != "tool") | F.col("role").isNull()))
    calls = plain.select("conv_id", "turn", F.explode(_ordered(schemas)("calls")).alias("call")).select("conv_id", "turn", "call.*")
    results = given.where(F.col("call_id").isNotNull() | (F.col("role") == "tool")).select("conv_id", F.col("turn").alias("own_turn"), "text", "call_id")
    owners = calls.where("id is not null").groupBy("conv_id", "id").agg(F.min(F.struct("turn", "step", "name")).alias("owner"))
    owners = owners.select(F.col("conv_id").alias("_conv"), F.col("id").alias("_id"), "owner")
    answered = results.where("call_id is not null").select("conv_id", F.col("call_id").alias("id")).distinct().withColumn("linked", F.lit(True))

    json_text = lambda **fields: F.to_json(F.struct(*[fields[k].alias(k) for k in sorted(fields)]), {"ignoreNullFields": "false"})
    none = F.lit(None).cast("string")
    out = ["conv_id", "turn", "step", "part", "kind", "call_id", "name", "linked", "problem", "json"]
    said = plain.select("conv_id", "turn", F.lit(-1).alias("step"), F.lit(0).alias("part"), F.lit("message").alias("kind"), none.alias("call_id"), none.alias("name"), F.lit(None).cast("boolean").alias("linked"), none.alias("problem"), json_text(role=F.col("role"), content=F.col("text")).alias("json"))
    called = calls.join(answered, ["conv_id", "id"], "left").withColumn("linked", F.coalesce("linked", F.lit(False)))
    called = called.select("conv_id", "turn", "step", F.lit(0).alias("part"), F.lit("call").alias("kind"), F.col("id").alias("call_id"), "name", "linked", "problem", json_text(id=F.col("id"), name=F.col("name"), arguments=F.col("arguments")).alias("json"))
    back = results.join(owners, (F.col("conv_id") == F.col("_conv")) & (F.col("call_id") == F.col("_id")), "left")
    back = back.select(
        "conv_id", F.coalesce("owner.turn", "own_turn").alias("turn"), F.coalesce("owner.step", F.lit(-1)).alias("step"), F.lit(1).alias("part"), F.lit("result").alias("kind"),
        "call_id", F.col("owner.name").alias("name"), F.col("owner").isNotNull().alias("linked"), none.alias("problem"),
        json_text(role=F.lit("tool"), tool_call_id=F.col("call_id"), content=F.col("text")).alias("json"),
    )
    return said.select(out).unionByName(called.select(out)).unionByName(back.select(out))
