"""Tool calls of conversations: linked, ordered, checked and serialised.

Calls and their results arrive as separate rows that share a call_id within a
conversation. A call may need the result of another: its arguments then hold
{"$result": "<call_id>"}. The outcome has a row for each call and each result, in
an order in which every result follows its call and every call the results it
needs. Built-in functions only.

Each side is joined to one summary row per identifier of the other, so repeated
identifiers never multiply rows, and no task needs a whole conversation. Rows
without conv_id or call_id link to nothing. Null arguments count as not JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewatch.functions.columns import with_end_mark
from ratewatch.sources.storage import durable

ID = ["conv_id", "call_id"]
NEEDED = r'\{\s*"\$result"\s*:\s*"([^"\\]+)"\s*\}'


def parsed(json: Column) -> Column:
    """The one JSON value that a string holds, or null."""
    text, checksum = with_end_mark(json)
    several = F.try_parse_json(text)
    alone = (F.try_variant_get(several, "$[1].checksum", "bigint") == checksum) & (
        F.try_variant_get(several, "$[2]", "variant").isNull()
    )
    return F.when(alone, F.try_variant_get(several, "$[0]", "variant"))


def problems(tool: Column, arguments: Column, schemas: dict[str, dict[str, str]]) -> Column:
    """What is wrong with the arguments of a call. A schema names the type of
    each argument: string, integer, number, boolean, array or object, with `?`
    after it if the argument may be missing. {"$result": ...} fits any type."""
    types = {
        "string": "^STRING",
        "integer": r"^BIGINT|^DECIMAL\([0-9]+,0\)",
        "number": "^BIGINT|^DECIMAL|^DOUBLE",
        "boolean": "^BOOLEAN",
        "array": "^ARRAY",
        "object": "^OBJECT",
    }
    given = F.try_variant_get(arguments, "$", "map<string,variant>")
    found = F.when(given.isNull(), F.array(F.lit("not an object")))
    for name, schema in schemas.items():
        checks = []
        for field, kind in schema.items():
            value = F.schema_of_variant(F.try_element_at(given, F.lit(field)))
            fits = value.rlike(types[kind.rstrip("?")]) | value.rlike(r"^OBJECT<`?\$result`?: STRING>$")
            missing = None if kind.endswith("?") else f"{field} is missing"
            checks.append(
                F.when(F.try_element_at(given, F.lit(field)).isNull(), F.lit(missing)).when(
                    ~fits, f"{field} is not {kind.rstrip('?')}"
                )
            )
        extra = F.transform(
            F.array_sort(F.array_except(F.map_keys(given), F.array(*map(F.lit, schema)))),
            lambda k: F.concat(k, F.lit(" is unknown")),
        )
        found = found.when(tool == name, F.concat(F.array_compact(F.array(*checks)), extra))
    return found.otherwise(F.array(F.lit("unknown tool")))


def levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for calls that need no other call's result,
    else one more than the highest level they need. Calls that wait for each
    other have no level.

    Every call that waits keeps the longest known path to each call it leads to;
    `needed` is null once that is one of level 0. Each round continues all paths
    by those of the calls they lead to, which doubles them, so the number of
    rounds grows with the logarithm of the level. A path that still leads to a
    waiting call after as many steps as there are waiting calls is in a circle."""
    known = calls.select(*ID).where("conv_id is not null and call_id is not null").distinct()
    needs = calls.select(
        *ID, F.explode(F.regexp_extract_all("arguments", F.lit(NEEDED), F.lit(1))).alias("needed")
    ).distinct()
    target = known.withColumnRenamed("call_id", "needed")
    needs = durable(needs.join(target, ["conv_id", "needed"], "left_semi").select(*ID, "needed"))
    waiting = needs.select(*ID).distinct()
    waits = waiting.select("conv_id", F.col("call_id").alias("needed"), F.lit(True).alias("waits"))
    longest = [F.max("most").alias("most"), F.max("length").alias("length")]
    paths = durable(
        needs.join(waits, ["conv_id", "needed"], "left")
        .join(waiting.groupBy("conv_id").agg(F.count("*").alias("most")), "conv_id")
        .select(*ID, F.when(F.col("waits"), F.col("needed")).alias("needed"), "most", F.lit(1).alias("length"))
        .groupBy(*ID, "needed")
        .agg(*longest)
    )
    going = F.col("needed").isNotNull() & (F.col("length") < F.col("most"))
    while not paths.where(going).isEmpty():
        onward = paths.select(
            "conv_id",
            F.col("call_id").alias("needed"),
            F.col("needed").alias("next"),
            F.col("length").alias("more"),
        )
        longer = (
            paths.where(going)
            .join(onward, ["conv_id", "needed"])
            .select(*ID, F.col("next").alias("needed"), "most", (F.col("length") + F.col("more")).alias("length"))
        )
        paths = durable(paths.where(~going).union(longer).groupBy(*ID, "needed").agg(*longest))
    placed = paths.groupBy(*ID).agg(F.max("length").alias("level"), F.count("needed").alias("circles"))
    return (
        known.join(waiting, ID, "left_anti")
        .withColumn("level", F.lit(0))
        .union(placed.where("circles = 0").drop("circles"))
    )


def link_calls(
    calls: DataFrame, results: DataFrame, schemas: dict[str, dict[str, str]]
) -> DataFrame:
    """Calls (conv_id, turn, call_id, tool, arguments) and results (conv_id,
    turn, call_id, content) as rows (conv_id, level, call_turn, call_id, kind,
    turn, linked, problems, json), sorted by the first five: `linked` tells
    whether the other side exists, `json` is the row as canonical JSON, with
    sorted keys and no spaces. Results of unknown calls come last, as do calls
    that wait for each other."""
    answered = results.groupBy(*ID).agg(F.lit(True).alias("linked"))
    asked = calls.groupBy(*ID).agg(F.min("turn").alias("call_turn"), F.lit(True).alias("linked"))
    order = levels(calls)
    arguments = parsed(F.col("arguments"))
    written = lambda **fields: F.to_json(F.struct(*(fields[k].alias(k) for k in sorted(fields))))
    called = (
        calls.join(answered.hint("shuffle_hash"), ID, "left")
        .withColumn("value", arguments)
        .select(
            *ID,
            "turn",
            F.col("turn").alias("call_turn"),
            F.lit("call").alias("kind"),
            "linked",
            problems(F.col("tool"), F.col("value"), schemas).alias("problems"),
            written(
                arguments=F.col("value"), id=F.col("call_id"), name=F.col("tool"), type=F.lit("call")
            ).alias("json"),
        )
    )
    returned = results.join(asked.hint("shuffle_hash"), ID, "left").select(
        *ID,
        "turn",
        "call_turn",
        F.lit("result").alias("kind"),
        "linked",
        F.array().cast("array<string>").alias("problems"),
        written(content=F.col("content"), id=F.col("call_id"), type=F.lit("result")).alias("json"),
    )
    columns = ["conv_id", "level", "call_turn", "call_id", "kind", "turn", "linked", "problems", "json"]
    sort = [F.col(c).asc_nulls_last() for c in columns[:5]]
    return (
        called.union(returned)
        .join(order, ID, "left")
        .withColumn("linked", F.coalesce("linked", F.lit(False)))
        .select(*columns)
        .orderBy(*sort, "turn")
    )
