"""Conversations with tool calls, checked, ordered and written as canonical JSON.

A message can call tools, and later messages bring the results, named by the
call's identifier.  Results are hash-joined to their calls, calls are ordered
after the calls whose results they need, arguments are checked against the
tools' parameters, and every message becomes one line of JSON with sorted keys
and no white space.  All steps are DataFrame expressions, and no conversation is
gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.session import checkpoint_dir

CALLS = "array<struct<id:string,name:string,arguments:string,needs:array<string>>>"


def argument_fault(arguments: Column, kinds: Column, required: Column) -> Column:
    """Why arguments don't fit a tool, or NULL.

    ``arguments`` is JSON text; ``kinds`` maps each parameter to ``STRING``,
    ``BIGINT``, ``DOUBLE`` or ``BOOLEAN``, and ``required`` lists some of them.
    """
    given = F.from_json(arguments, "map<string,variant>")
    names = F.map_keys(given)
    wrong = F.map_filter(given, lambda k, v: ~F.coalesce(_fits(F.regexp_replace(F.schema_of_variant(v), r"DECIMAL\(.*\)", "DOUBLE"), kinds[k]), F.lit(False)))
    return (
        F.when(kinds.isNull(), "unknown tool")
        .when(F.try_parse_json(arguments).isNull() | given.isNull(), "arguments are no JSON object")
        .when(F.size(F.array_except(required, names)) > 0, "missing argument")
        .when(F.size(F.array_except(names, F.map_keys(kinds))) > 0, "unknown argument")
        .when(F.size(F.map_keys(wrong)) > 0, "wrong type")
    )


def _fits(given: Column, wanted: Column) -> Column:
    return (given == wanted) | (wanted == "DOUBLE") & (given == "BIGINT")


def message_levels(calls: Column) -> Column:
    """Level of each call of one message, given its array of calls.

    Calls that need none of the others have level 0, each other one more than the
    highest it needs.  Calls in a cycle, and those that need them, have level -1.
    """
    ids = F.transform(calls, lambda c: c["id"])
    places = F.transform(calls, lambda c: F.filter(F.transform(c["needs"], lambda n: F.array_position(ids, n).cast("int")), lambda k: k > 0))

    def step(levels: Column, inner: Column) -> Column:
        def level(needed: Column) -> Column:
            known = F.transform(needed, lambda k: F.get(levels, k - 1))
            return F.when(F.exists(known, lambda v: v < 0), F.lit(-1)).otherwise(F.coalesce(F.array_max(known), F.lit(-1)) + 1)

        return F.transform(inner, lambda needed: level(F.coalesce(needed, F.array().cast("array<int>"))))

    # As many steps as there are calls that wait for others of the message; the
    # places are bound as a variable, so that no step searches for them again.
    return F.transform(
        F.array(places),
        lambda inner: F.aggregate(F.filter(inner, lambda needed: F.size(needed) > 0), step(F.transform(inner, lambda _: F.lit(-1)), inner), lambda levels, _: step(levels, inner)),
    )[0]


def blocked_calls(calls: DataFrame) -> DataFrame:
    """``conv_id`` and ``id`` of the calls that can never run.

    ``calls`` has ``conv_id``, ``id``, ``turn``, ``level`` in its message, its
    ``inner`` needs there and the ``outer`` ones, which must be calls of earlier turns.
    A call is blocked if it waits in a cycle, needs a call that does not exist or comes
    later, or needs a blocked one.  Chains of calls that need one other each are
    followed in steps that double, so their length costs only its logarithm in
    jobs; each step after that settles calls with several needs.
    """
    known = calls.dropDuplicates(["conv_id", "id"])
    outer = known.select("conv_id", "id", "turn", F.explode("outer").alias("need"))
    earlier = known.select("conv_id", F.col("id").alias("need"), F.col("turn").alias("done"))
    missing = outer.join(earlier, ["conv_id", "need"], "left").where("done is null or done >= turn").select("conv_id", "id")
    blocked = missing.union(known.where("level < 0").select("conv_id", "id")).distinct().checkpoint()
    if blocked.isEmpty():
        return blocked

    needs = known.join(blocked, ["conv_id", "id"], "left_anti").select("conv_id", "id", F.concat("inner", "outer").alias("needs")).where(F.size("needs") > 0).checkpoint()
    chain = needs.where(F.size("needs") == 1).select("conv_id", "id", F.col("needs")[0].alias("end")).checkpoint()
    moved = True
    while moved:
        ahead = chain.select("conv_id", F.col("id").alias("end"), F.col("end").alias("next"))
        stepped = chain.join(ahead, ["conv_id", "end"], "left").select("conv_id", "id", F.coalesce("next", "end").alias("end"), F.col("next").isNotNull().alias("moved")).checkpoint()
        chain, moved = stepped.drop("moved"), not stepped.where("moved").isEmpty()
    several = needs.where(F.size("needs") > 1).select("conv_id", F.col("id").alias("asks"), F.explode("needs").alias("id"))
    several = several.join(chain, ["conv_id", "id"], "left").select("conv_id", "asks", F.coalesce("end", "id").alias("id")).checkpoint()
    new = blocked
    while not new.isEmpty():
        more = several.join(new, ["conv_id", "id"], "left_semi").select("conv_id", F.col("asks").alias("id")).distinct()
        new = more.join(blocked, ["conv_id", "id"], "left_anti").checkpoint()
        blocked = blocked.union(new).checkpoint()
    return blocked.union(chain.join(blocked.withColumnRenamed("id", "end"), ["conv_id", "end"], "left_semi").select("conv_id", "id"))


def format_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One line of canonical JSON for each message, call and result.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls``
    (JSON array of objects with ``id``, ``name``, ``arguments`` and, where a call
    uses earlier results, ``needs``) and ``tool_call_id`` (set on results).
    ``tools`` has ``name``, ``kinds`` and ``required``, as for ``argument_fault``.

    Sorting a conversation by ``turn``, ``level``, ``call`` and ``step`` puts
    each call after what it needs and each result right behind its call, even if
    it was stored before it.  A call can need others of its message, and calls of earlier turns.
    ``fault`` is NULL for sound rows; it names bad arguments, a call without
    result, a result without call, or calls that can never run.  Of calls that share an identifier the first counts, the
    others are faults.  NULL texts are kept as JSON null, rows without
    conversation link to nothing, and other columns are ignored.
    """
    checkpoint_dir(messages.sparkSession)
    plain = messages.where("tool_call_id is null").select(
        "conv_id", "turn", F.lit(-1).alias("level"), F.lit(-1).alias("call"), F.lit(0).alias("step"),
        F.to_json(F.struct(F.col("text").alias("content"), "role"), {"ignoreNullFields": "false"}).alias("json"), F.lit(None).cast("string").alias("fault"),
    )
    asked = messages.where("tool_calls is not null").select("conv_id", "turn", F.from_json("tool_calls", CALLS).alias("calls"))
    levelled = asked.select("conv_id", "turn", "calls.id", F.posexplode(F.arrays_zip("calls", message_levels(F.col("calls")).alias("level"))).alias("call", "c"))
    needs = F.array_distinct(F.coalesce("c.calls.needs", F.array().cast("array<string>")))
    listed = levelled.select(
        "conv_id", "turn", "call", "c.calls.id", "c.calls.name", "c.calls.arguments", "c.level", F.array_intersect(needs, "id").alias("inner"), F.array_except(needs, "id").alias("outer")
    )
    first = listed.groupBy("conv_id", "id").agg(F.min(F.struct("turn", "call")).alias("first"))
    calls = listed.join(first, ["conv_id", "id"], "left").withColumn("again", F.col("first") != F.struct("turn", "call")).drop("first").checkpoint()
    sound = calls.where(~F.col("again"))
    results = messages.where("tool_call_id is not null").select("conv_id", F.col("tool_call_id").alias("id"), F.col("turn").alias("result_turn"), F.col("text").alias("result"))
    answered = results.select("conv_id", "id").distinct().withColumn("answered", F.lit(True))
    checked = (
        calls.join(blocked_calls(sound).withColumn("blocked", F.lit(True)), ["conv_id", "id"], "left").join(answered, ["conv_id", "id"], "left")
        .join(tools.select("name", "kinds", "required"), "name", "left")
    )
    fault = (
        F.when(F.col("again"), "repeated identifier").when(F.col("blocked"), "needs a call that cannot run")
        .otherwise(F.coalesce(argument_fault(F.col("arguments"), F.col("kinds"), F.col("required")), F.when(F.col("answered").isNull(), "no result")))
    )
    # Parsed objects keep their keys sorted, which makes the text canonical.
    arguments = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.to_json(F.struct(F.col("arguments").alias("raw"))))
    called = checked.select(
        "conv_id", "turn", F.greatest("level", F.lit(0)).alias("level"), "call", F.lit(1).alias("step"),
        F.concat(F.lit('{"arguments":'), arguments, F.lit(","), F.substr(F.to_json(F.struct("id", "name"), {"ignoreNullFields": "false"}), F.lit(2))).alias("json"), fault.alias("fault"),
    )
    placed = checked.where(~F.col("again")).select("conv_id", "id", "turn", "level", "call").dropDuplicates(["conv_id", "id"])
    returned = results.join(placed, ["conv_id", "id"], "left").select(
        "conv_id", F.coalesce("turn", "result_turn").alias("turn"), F.greatest("level", F.lit(0)).alias("level"), F.coalesce("call", F.lit(0)).alias("call"), F.lit(2).alias("step"),
        F.to_json(F.struct(F.col("result").alias("content"), F.lit("tool").alias("role"), F.col("id").alias("tool_call_id")), {"ignoreNullFields": "false"}).alias("json"),
        F.when(F.col("turn").isNull(), "no such call").alias("fault"),
    )
    return plain.union(called).union(returned)
