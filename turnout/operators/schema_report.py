"""Union schema of the decoded feed records, one row per leaf path.

Each object is taken apart level by level: object members become
``parent.key`` nodes and array elements ``parent[]`` nodes.  Every node is
classified by its VARIANT kind, the kinds are merged per path by a grouped
aggregate, and the merge rules of JSON schema inference decide the type:
integers stay ``bigint``, integers mixed with fractions or exponents widen to
``double``, a path that is sometimes an object or array and sometimes a
scalar collapses to ``string`` and loses its sub-paths.

The number of passes equals the nesting depth of the records, not their count.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.functions import messages as M
from turnout.session import written

SCALARS = ["int", "frac", "bool", "string"]


def _kind_class(node):
    k = M.kind(node)
    return (F.when(k.startswith("OBJECT"), "object").when(k.startswith("ARRAY"), "array")
            .when(k == "VOID", "null").when(k.isin(M.INTEGER_KINDS), "int")
            .when(k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT"), "frac")
            .when(k == "BOOLEAN", "bool").otherwise("string"))


def _children(nodes: DataFrame) -> DataFrame:
    members = (nodes.where(F.col("cls") == "object")
               .select("path", "anc", F.explode(F.call_function(
                   "try_variant_get", F.col("node"), F.lit("$"), F.lit("map<string,variant>"))).alias("k", "node"))
               .select(F.concat_ws(".", "path", "k").alias("path"),
                       F.array_append("anc", F.col("path")).alias("anc"), "node"))
    elems = (nodes.where(F.col("cls") == "array")
             .select(F.concat("path", F.lit("[]")).alias("path"),
                     F.array_append("anc", F.col("path")).alias("anc"),
                     F.explode(F.call_function("try_variant_get", F.col("node"), F.lit("$"),
                                               F.lit("array<variant>"))).alias("node")))
    return members.unionByName(elems).withColumn("cls", _kind_class(F.col("node")))


def schema_report(msgs: DataFrame) -> DataFrame:
    """One row per leaf path of all decoded objects: ``path``, ``type``."""
    text = M.unwrapped_text(F.col("value"))
    objs = (msgs.select(text.alias("t")).where(M.is_object_text(F.col("t")))
            .select(M.parsed(F.col("t")).alias("node")))
    level = (objs.select(F.explode(F.call_function("try_variant_get", F.col("node"), F.lit("$"),
                                                  F.lit("map<string,variant>"))).alias("path", "node"))
             .select("path", F.array().cast("array<string>").alias("anc"), "node")
             .withColumn("cls", _kind_class(F.col("node"))))
    # A level is kept until the next one is built from it; of its values only the
    # distinct paths and kinds stay.
    seen, above = [], None
    while True:
        level = level.persist(StorageLevel.MEMORY_AND_DISK)
        seen.append(written(level.select("path", "anc", "cls").distinct(), "schema-level"))
        if above is not None:
            above.unpersist()
        if seen[-1].where(F.col("cls").isin("object", "array")).isEmpty():
            level.unpersist()
            break
        above, level = level, _children(level)
    nodes = seen[0]
    for more in seen[1:]:
        nodes = nodes.unionByName(more)
    per_path = nodes.groupBy("path").agg(F.collect_set("cls").alias("kinds"), F.first("anc").alias("anc"))

    def has(cls):
        return F.array_contains("kinds", cls)

    scalar = F.exists("kinds", lambda x: x.isin(SCALARS))
    conflict = ((has("object") | has("array")) & scalar) | (has("object") & has("array"))
    typed = per_path.select(
        "path", "anc", conflict.alias("conflict"),
        (has("array") & ~has("object") & ~scalar).alias("array_only"),
        F.when(conflict, "string")
        .when(has("object") | has("array"), None)
        .when(F.forall("kinds", lambda x: x.isin("int", "null")) & has("int"), "bigint")
        .when(F.forall("kinds", lambda x: x.isin("int", "frac", "null")) & has("frac"), "double")
        .when(F.forall("kinds", lambda x: x.isin("bool", "null")) & has("bool"), "boolean")
        .otherwise("string").alias("type"))
    conflicts = typed.where("conflict").select(F.col("path").alias("cpath"))
    below_conflict = (typed.select("path", F.explode("anc").alias("cpath"))
                      .join(conflicts, "cpath").select("path").distinct())
    kept = typed.join(below_conflict, "path", "left_anti")
    # Arrays whose elements never appear still have an element path, typed string.
    empty_arrays = (kept.where("array_only")
                    .select(F.concat("path", F.lit("[]")).alias("path"))
                    .join(kept.select("path"), "path", "left_anti")
                    .select("path", F.lit("string").alias("type")))
    return (kept.where(F.col("type").isNotNull()).select("path", "type")
            .unionByName(empty_arrays))
