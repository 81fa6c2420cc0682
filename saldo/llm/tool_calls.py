"""Chat formatting: linking tool calls to their results.

An assistant message may hold calls, ``{"tool_calls": [{"id", "name",
"arguments"}]}``, and a tool message a result, ``{"tool_call_id", "content"}``.  An
argument ``{"result_of": id}`` stands for an earlier call's result.  Calls and
results are joined by conversation and id.  A call follows the results it
uses and a result follows its call, whatever order they were logged in.
Arguments are checked against the tools' schemas, and each message becomes one
line of canonical JSON: keys sorted, no blanks, text as it is.

No conversation is gathered in one place: an order is a pair of numbers that
sorts its messages.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm.texts import add_columns
from saldo.operators.storage import Warehouse

TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}
PARSED = "calls array<struct<id:string,name:string,uses:array<string>,fault:string,json:string>>, result_id string, message string"


def canonical(value: object) -> str:
    return storable(json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":")))


def storable(text: str) -> str:
    """Half of an escaped character pair is no text; it stays escaped."""
    return text.encode("utf-8", "backslashreplace").decode()


def fault_in(arguments: object, schema: dict | None) -> str | None:
    """What makes the arguments invalid under a tool's schema, if anything."""
    if schema is None:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "arguments are not an object"
    return fault_in_fields(arguments, {"properties": {}} | schema, "")


def fault_in_fields(value: dict, schema: dict, path: str) -> str | None:
    """The first fault in an object's fields; without ``properties`` it may have any."""
    fields = schema.get("properties")
    for name in sorted({*value, *schema.get("required", [])}):
        if name not in value:
            return f"missing: {path}{name}"
        if fields is not None and name not in fields:
            return f"unknown: {path}{name}"
        if fault := fields and fault_in_value(value[name], fields[name], f"{path}{name}"):
            return fault
    return None


def fault_in_value(value: object, schema: dict, path: str) -> str | None:
    if isinstance(value, dict) and set(value) == {"result_of"}:
        return None  # known only when the call is made
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, TYPES[kind]) and (kind == "boolean" or not isinstance(value, bool)) for kind in kinds):
        return f"not of type {' or '.join(kinds)}: {path}"
    if "enum" in schema and value not in schema["enum"]:
        return f"not allowed: {path}"
    if isinstance(value, dict):
        return fault_in_fields(value, schema, f"{path}.")
    if isinstance(value, list) and isinstance(schema.get("items"), dict):
        return next(filter(None, (fault_in_value(v, schema["items"], f"{path}[{i}]") for i, v in enumerate(value))), None)
    return None


def results_used(value: object) -> list[str]:
    """The ids of the calls whose results stand anywhere in the value."""
    inner = value.values() if isinstance(value, dict) else value if isinstance(value, list) else []
    own = [value["result_of"]] if isinstance(value, dict) and isinstance(value.get("result_of"), str) else []
    return own + [used for v in inner for used in results_used(v)]


def parse(role: str | None, text: str | None, schemas: dict) -> tuple[list[dict], str | None, str | None]:
    """A message's calls, the call that it answers, and its canonical JSON, which
    is None if it says nothing beside its calls."""
    plain = canonical({"content": text, "role": role})
    if role not in ("assistant", "tool"):
        return [], None, plain
    try:
        return parse_body(role, json.loads(text or ""), schemas, plain)
    except (ValueError, RecursionError):  # not JSON, or nested too deeply to be a message
        return [], None, plain


def parse_body(role: str, body: object, schemas: dict, plain: str) -> tuple[list[dict], str | None, str | None]:
    if role == "tool" and isinstance(body, dict) and isinstance(body.get("tool_call_id"), str):
        return [], storable(body["tool_call_id"]), canonical({"content": body.get("content"), "role": role, "tool_call_id": body["tool_call_id"]})
    calls = body.get("tool_calls") if role == "assistant" and isinstance(body, dict) else None
    if not isinstance(calls, list) or not all(isinstance(c, dict) and isinstance(c.get("id"), str) for c in calls):
        return [], None, plain
    if calls:
        plain = canonical({"content": body["content"], "role": role}) if body.get("content") else None
    made = []
    for call in calls:
        name, arguments = call.get("name"), call.get("arguments")
        values = arguments.values() if isinstance(arguments, dict) else []
        uses = [used for value in values for used in results_used(value)]
        fault = fault_in(arguments, schemas.get(name) if isinstance(name, str) else None)
        line = canonical({"arguments": arguments, "id": call["id"], "name": name, "role": role})
        fault = fault and storable(fault)
        made.append({"id": storable(call["id"]), "name": storable(str(name)), "uses": [storable(u) for u in uses], "fault": fault, "json": line})
    return made, None, plain


def same_call(a: str, b: str) -> Column:
    return F.col(f"{a}conv").eqNullSafe(F.col(f"{b}conv")) & (F.col(f"{a}id") == F.col(f"{b}id"))


def order_calls(calls: DataFrame, answered: DataFrame, store: Warehouse) -> DataFrame:
    """Place each call (``conv``, ``id``, ``turn``, ``uses``) after the results it uses.

    Returns ``conv``, ``id`` and ``at``: a turn and, among what was moved to the same
    turn, a step.  Rounds go on until no call is left whose needs are all
    placed, so there are as many as the longest chain of calls.  A call without
    a row needs itself, or a result that is missing.
    """
    needs = store.stage(
        calls.where(F.size("uses") > 0).select("conv", "id", "turn", F.explode(F.array_distinct("uses")).alias("_id")), "needs"
    )
    usable = calls.join(answered.select(F.col("conv").alias("_conv"), F.col("id").alias("_id")), same_call("", "_"), "left_semi")
    placed = store.stage(calls.where(F.size("uses") == 0).select("conv", "id", F.struct("turn", F.lit(0).alias("step")).alias("at")), "placed")
    ready = placed.join(usable.select(F.col("conv").alias("_conv"), F.col("id").alias("_id")), same_call("", "_"), "left_semi")
    met = None
    while True:
        now = needs.join(ready.select(F.col("conv").alias("_conv"), F.col("id").alias("ready"), "at"), F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("_id") == F.col("ready")))
        now = now.select("conv", "id", "_id", "turn", "at")
        met = store.stage(now if met is None else met.union(now), "met")
        counts = needs.groupBy("conv", "id").agg(F.count(F.lit(1)).alias("n"))
        full = met.groupBy("conv", "id", "turn").agg(F.count(F.lit(1)).alias("have"), F.max("at").alias("after"))
        full = full.join(counts.select(F.col("conv").alias("_conv"), F.col("id").alias("_id"), "n"), same_call("", "_")).where("have = n")
        after = F.struct(F.col("after.turn").alias("turn"), (F.col("after.step") + 1).alias("step"))
        own = F.struct("turn", F.lit(0).alias("step"))
        fresh = full.select("conv", "id", F.greatest(own, after).alias("at"))
        fresh = fresh.join(placed.select(F.col("conv").alias("_conv"), F.col("id").alias("_id")), same_call("", "_"), "left_anti")
        fresh = store.stage(fresh, "fresh")
        if fresh.isEmpty():
            return placed
        placed = placed.union(fresh)
        ready = fresh.join(usable.select(F.col("conv").alias("_conv"), F.col("id").alias("_id")), same_call("", "_"), "left_semi")


def link_tool_calls(messages: DataFrame, schemas: dict) -> DataFrame:
    """Format ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) for training.

    ``schemas`` gives each tool's ``properties`` and ``required`` arguments.  Returns a
    row for each call, result and other message: ``conv_id``, ``turn`` and ``step``
    (its new order; ties keep ``part``, a call's place in its message), ``role``,
    ``call_id``, ``status`` and ``json``.

    Status: ``message``; ``linked``; ``unanswered`` (a call without result);
    ``orphan`` (a result without call); ``repeated`` (any but the first call or result
    of an id); ``blocked`` (a call that needs a missing result, or itself);
    ``invalid`` (arguments against the schema, said in ``fault``).  A NULL ``conv_id`` is
    a conversation of its own, a NULL ``turn`` comes first, and text that is not
    such JSON is a plain message.
    """
    store = Warehouse.for_run(messages.sparkSession, "chat")

    def read(batch: pa.RecordBatch) -> dict:
        rows = [parse(r, t, schemas) for r, t in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist())]
        return dict(zip(("calls", "result_id", "message"), map(list, zip(*rows))))

    parsed = messages.select(F.col("conv_id").alias("conv"), F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), "role", "text")
    parsed = store.stage(add_columns(parsed, PARSED, read, keep=["conv", "turn", "role"]), "parsed")

    all_calls = parsed.select("conv", "turn", "role", F.posexplode("calls").alias("part", "call")).select("conv", "turn", "role", "part", "call.*")
    all_results = parsed.where("result_id is not null").select("conv", "turn", "role", F.col("result_id").alias("id"), F.col("message").alias("json"))
    # Of several calls or results with one id, the first counts.
    fields = ["turn", "part", "json", "role", "name", "uses", "fault"]
    calls = store.stage(all_calls.groupBy("conv", "id").agg(F.min(F.struct(*fields)).alias("c")).select("conv", "id", "c.*"), "calls")
    results = store.stage(all_results.groupBy("conv", "id").agg(F.min(F.struct("turn", "json", "role")).alias("r")).select("conv", "id", "r.*"), "results")
    places = order_calls(calls, results, store)

    answer = results.select(F.col("conv").alias("_conv"), F.col("id").alias("_id"), F.col("json").alias("answer"), F.col("role").alias("answer_role"))
    place = places.select(F.col("conv").alias("p_conv"), F.col("id").alias("p_id"), "at")
    linked = calls.join(answer, same_call("", "_"), "left").join(place, same_call("", "p_"), "left")
    status = (
        F.when(F.col("fault").isNotNull(), "invalid").when(F.col("at").isNull(), "blocked").when(F.col("answer").isNull(), "unanswered").otherwise("linked")
    )
    at = F.coalesce("at", F.struct("turn", F.lit(0).alias("step")))
    linked = store.stage(linked.withColumn("status", status).withColumn("at", at), "linked")

    def rows(df: DataFrame, turn: str, step: Column, part: Column, call_id: str | None, status: Column, fault: Column | None = None, role: str = "role", line: str = "json") -> DataFrame:
        none = F.lit(None).cast("string")
        return df.select(
            F.col("conv").alias("conv_id"),
            F.col(turn).cast("long").alias("turn"),
            step.cast("int").alias("step"),
            part.cast("int").alias("part"),
            F.col(role).alias("role"),
            (F.col(call_id) if call_id else none).alias("call_id"),
            status.alias("status"),
            (none if fault is None else fault).alias("fault"),
            F.col(line).alias("json"),
        )

    zero = F.lit(0)
    # Steps are doubled to leave room for the result after its call.
    step = F.col("at.step") * 2
    others = parsed.where("result_id is null and message is not null")
    known = calls.select(F.col("conv").alias("_conv"), F.col("id").alias("_id"))
    orphans = results.join(known, same_call("", "_"), "left_anti")
    return (
        rows(others, "turn", zero, zero, None, F.lit("message"), line="message")
        .union(rows(linked, "at.turn", step, F.col("part"), "id", F.col("status"), F.col("fault")))
        .union(rows(linked.where("answer is not null"), "at.turn", step + 1, F.col("part"), "id", F.col("status"), role="answer_role", line="answer"))
        .union(rows(orphans, "turn", zero, zero, "id", F.lit("orphan")))
        .union(rows(later(all_calls, calls, ["turn", "part", "json"]), "turn", zero, F.col("part"), "id", F.lit("repeated"), F.col("fault")))
        .union(rows(later(all_results, results, ["turn", "json"]), "turn", zero, zero, "id", F.lit("repeated")))
    )


def later(rows: DataFrame, firsts: DataFrame, order: list[str]) -> DataFrame:
    """The rows that are not the first of their id; of equal rows one is the first."""
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    first = firsts.select(F.col("conv").alias("_conv"), F.col("id").alias("_id"), F.struct(*order).alias("_first"))
    others = F.col("_copies") - F.struct(*order).eqNullSafe(F.col("_first")).cast("int")
    found = counted.join(first, same_call("", "_")).withColumn("_copy", F.explode(F.array_repeat(F.lit(1), others)))
    return found.select(*rows.columns)
