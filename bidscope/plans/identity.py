"""Identity jobs: the device-ID graph, its components and merged profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope.operators import identity as ID
from bidscope.operators.ids import with_all_ids
from bidscope.operators.profiles import pack_profiles
from bidscope.plans import reference_sql as Q
from bidscope.plans.profiles import DEFAULT_DAY, open_profile_store, tag_counts
from bidscope.session import run_dir
from bidscope.sources.log import read_log_table
from bidscope.sources.tables import read_table, stored


def _rows_with_ids(spark: SparkSession, tables: str) -> DataFrame:
    return with_all_ids(read_log_table(spark, tables)).select("ids")


def identity_vertices(spark: SparkSession, tables: str) -> DataFrame:
    """Every device ID with the number of rows it is the primary ID of."""
    return ID.identity_vertices(_rows_with_ids(spark, tables))


def identity_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Links from each row's primary ID to each of its IDs."""
    return ID.identity_edges(_rows_with_ids(spark, tables))


def device_components(spark: SparkSession, tables: str) -> DataFrame:
    """Each device ID with its identity: the smallest ID connected to it.

    The edges are materialized once and the vertices taken from them, so the log is
    read a single time.
    """
    edges = stored(ID.identity_edges(_rows_with_ids(spark, tables)), "identity-edges")
    return ID.connected_components(edges, ID.edge_vertices(edges))


def component_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Per identity: member IDs and log rows."""
    vertices = ID.identity_vertices(_rows_with_ids(spark, tables))
    return ID.component_sizes(device_components(spark, tables), vertices)


def hub_identifiers(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty IDs linked to the most other IDs."""
    return ID.hub_identifiers(identity_edges(spark, tables))


def merged_profiles(spark: SparkSession, tables: str, cache_root: str | None = None) -> DataFrame:
    """One profile per identity: tag weights summed over its device IDs, members as weight-0 tags."""
    return ID.merged_profiles(tag_counts(spark, tables, cache_root), device_components(spark, tables))


def merged_profile_store(
    spark: SparkSession, tables: str, store_root: str | None = None, day: str = DEFAULT_DAY
) -> DataFrame:
    """Store the merged profiles under ``day``, keyed by identity; returns the stored rows."""
    packed = stored(
        pack_profiles(merged_profiles(spark, tables), key="component").withColumnRenamed("component", "user_id"),
        "packed-identities",
    )
    store = open_profile_store(spark, tables, store_root or run_dir(spark, "profile_store"))
    store.upsert_day(day, packed)
    written = packed.select("user_id")
    return store.read_day(day).join(written, "user_id", "left_semi").select(
        "user_id", F.lit(day).alias("day"), "tags"
    )


def node_components(spark: SparkSession, tables: str) -> DataFrame:
    """Connected components of the people link graph, with their members sorted by id."""
    nodes = read_table(spark, tables, "graph_nodes").select("id", "name", "age")
    links = read_table(spark, tables, "graph_links").select("src", "dst")
    vertices = nodes.select("id").unionByName(links.select(F.col("src").alias("id"))).unionByName(
        links.select(F.col("dst").alias("id"))
    )
    components = ID.connected_components(links, vertices)
    return ID.component_members(components, nodes)


_ID_ROWS = (
    f"{Q.normalized_log()},\n"
    f"id_rows AS (SELECT * FROM (SELECT {Q.all_ids_sql()} AS ids FROM log) WHERE len(ids) > 0),\n"
    "vertices AS (\n"
    "  SELECT id, CAST(sum(CASE WHEN pos = 1 THEN 1 ELSE 0 END) AS BIGINT) AS rows FROM (\n"
    "    SELECT unnest(ids) AS id, unnest(range(1, len(ids) + 1)) AS pos FROM id_rows\n"
    "  ) GROUP BY 1\n"
    "),\n"
    "edges AS (SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM id_rows)"
)

IDENTITY_VERTICES_SQL = f"WITH {_ID_ROWS}\nSELECT id, rows FROM vertices"

IDENTITY_EDGES_SQL = f"WITH {_ID_ROWS}\nSELECT src, dst FROM edges"

HUB_IDENTIFIERS_SQL = (
    f"WITH {_ID_ROWS},\n"
    "links AS (SELECT DISTINCT greatest(src, dst) AS a, least(src, dst) AS b FROM edges WHERE src <> dst),\n"
    "degrees AS (SELECT id, count(*) AS degree FROM (SELECT a AS id FROM links UNION ALL SELECT b FROM links) GROUP BY 1)\n"
    "SELECT CAST(row_number() OVER (ORDER BY degree DESC, id) AS INTEGER) AS rank, id, degree "
    "FROM degrees ORDER BY degree DESC, id LIMIT 20"
)

_COMPONENTS = f"WITH RECURSIVE {_ID_ROWS},\n{Q.components_ctes('edges', 'vertices')}"

DEVICE_COMPONENTS_SQL = f"{_COMPONENTS}\nSELECT id, component FROM components"

COMPONENT_SIZES_SQL = (
    f"{_COMPONENTS}\nSELECT component, count(*) AS members, CAST(sum(rows) AS BIGINT) AS rows "
    "FROM components JOIN vertices USING (id) GROUP BY 1"
)

_MERGED = (
    f"WITH RECURSIVE {Q.profile_ctes()},\n"
    f"id_rows AS (SELECT * FROM (SELECT {Q.all_ids_sql()} AS ids FROM log) WHERE len(ids) > 0),\n"
    "vertices AS (SELECT DISTINCT unnest(ids) AS id FROM id_rows),\n"
    "edges AS (SELECT DISTINCT ids[1] AS src, unnest(ids) AS dst FROM id_rows),\n"
    f"{Q.components_ctes('edges', 'vertices')},\n"
    "merged AS (\n"
    "  SELECT component, tag, CAST(sum(weight) AS BIGINT) AS weight FROM (\n"
    "    SELECT c.component, p.tag, p.weight FROM profiles p JOIN components c ON p.user_id = c.id\n"
    "    UNION ALL SELECT component, id AS tag, 0 AS weight FROM components\n"
    "  ) GROUP BY 1, 2\n"
    ")"
)

MERGED_PROFILES_SQL = f"{_MERGED}\nSELECT component, tag, weight FROM merged"

MERGED_PROFILE_STORE_SQL = (
    f"{_MERGED}\nSELECT component AS user_id, '{DEFAULT_DAY}' AS day, "
    "string_agg(tag || ',' || CAST(weight AS VARCHAR), ',' ORDER BY tag) AS tags FROM merged GROUP BY 1"
)

NODE_COMPONENTS_SQL = (
    "WITH RECURSIVE graph_vertices AS (\n"
    "  SELECT id FROM graph_nodes UNION SELECT src FROM graph_links UNION SELECT dst FROM graph_links\n"
    "),\n"
    f"{Q.components_ctes('graph_links', 'graph_vertices')}\n"
    "SELECT c.component, count(*) AS size, "
    "list_sort(list(struct_pack(id := c.id, name := n.name, age := n.age))) AS members\n"
    "FROM components c LEFT JOIN graph_nodes n ON c.id = n.id GROUP BY 1"
)
