"""Entity resolution: one area for every spelling and code an entity was delivered under.

Stored names are normalised (Unicode NFC, case folding, white space) and a
leading "former " is dropped, so renamed, re-spelled and re-cased entries of
one area share a name key.  Name keys and codes form a graph whose edges are
the (name, code) pairs seen in any source; each connected component is one
area.  A name with two codes joins both codes into one area, and a code
delivered under a new name joins that name, so renamed and re-coded entries
resolve together.

A blank code is no code and a blank name no name: neither joins anything.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.names import normalized_name
from starmart.operators.components import connected_components
from starmart.operators.dimensions import surrogate_keys


def _stack(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def name_key(entity_normalised):
    return F.regexp_replace(entity_normalised, r"^former ", "")


def resolve_entities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per stored (table, entity, code): its area id, name key and area codes."""
    stored = _stack(
        [df.select(F.lit(name).alias("table_name"), "Entity", "Code").distinct() for name, df in tables.items()]
    )
    names = stored.select("Entity").distinct().withColumn("_key", name_key(normalized_name(F.col("Entity"))))
    keyed = stored.join(names, "Entity")
    named = F.when(F.trim("_key") != "", F.concat(F.lit("n:"), F.col("_key")))
    coded = F.when(F.trim("Code") != "", F.concat(F.lit("c:"), F.col("Code")))
    # Rows with neither stay together as the one unnamed area.
    name_node = F.coalesce(named, coded, F.lit("n:"))
    edges = keyed.select(name_node.alias("src"), F.coalesce(coded, name_node).alias("dst")).distinct()
    components = connected_components(edges)
    areas = surrogate_keys(components.select("component").distinct(), "component", "area_id", id_type="bigint")
    node_area = components.join(areas, "component").select("node", "area_id")
    area_codes = (
        node_area.where(F.col("node").startswith("c:"))
        .groupBy("area_id")
        .agg(
            F.min(F.expr("substring(node, 3)")).alias("area_code"),
            F.count(F.lit(1)).alias("n_codes"),
        )
    )
    resolved = keyed.join(node_area.withColumnRenamed("node", "_node"), name_node == F.col("_node"))
    return resolved.join(area_codes, "area_id", "left").select(
        "table_name",
        F.col("Entity").alias("entity"),
        F.col("Code").alias("code"),
        F.col("_key").alias("name_key"),
        "area_id",
        "area_code",
        F.coalesce(F.col("n_codes"), F.lit(0)).cast("bigint").alias("n_codes"),
    )
