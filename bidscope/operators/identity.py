"""Identity resolution: device IDs seen together on a log row form one identity.

Each row links its primary ID to every ID it carries (a star, not all pairs), and
the connected components of that graph are the identities, each labelled by its
smallest ID. Components are found with the alternating large-star / small-star
method (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014):
it needs O(log² n) rounds where label propagation needs as many rounds as the
graph's diameter, and every step is a ``groupBy(...).min`` or an equi-join, so a
hub vertex such as a placeholder MAC shared by millions of rows is split by
partial aggregation and adaptive skew handling rather than landing in one task.
Text IDs are numbered in their order first, so the rounds pass on short numbers instead
of texts and the smallest number still stands for the smallest ID.
Both steps of every round are stored in the shared folder: each step reads its input
more than once, and a lost executor recomputes only the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidscope.operators.joins import BROADCAST_MAX_ROWS
from bidscope.sources.tables import stored

MAX_ROUNDS = 100


def identity_vertices(rows_with_ids: DataFrame) -> DataFrame:
    """Every distinct ID with the number of rows it is the primary (first) ID of."""
    ids = rows_with_ids.select(F.posexplode("ids").alias("pos", "id"))
    return ids.groupBy("id").agg(F.sum(F.when(F.col("pos") == 0, 1).otherwise(0)).cast("bigint").alias("rows"))


def edge_vertices(edges: DataFrame) -> DataFrame:
    """The vertices of star edges: every ID is the target of its own row's star."""
    return edges.select(F.col("dst").alias("id")).distinct()


def identity_edges(rows_with_ids: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs from each row's primary ID to each of its IDs, itself included."""
    return rows_with_ids.select(F.get("ids", 0).alias("src"), F.explode("ids").alias("dst")).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as ``(a, b)`` with ``a > b``; self links dropped, repeats collapsed."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
    )


# Vertices with more links than this join their neighbourhood minimum through a
# broadcast of the hot vertices alone; there are at most (links / HOT_DEGREE) of them.
HOT_DEGREE = 1_000_000


def _join_minimum(rows: DataFrame, key: str, minima: DataFrame, hot_degree: int | None) -> DataFrame:
    """``rows`` joined with ``minima`` (``key``, ``m``, ``degree``) on ``key``.

    A hub vertex (a placeholder ID shared by millions of rows) would put all of its
    rows into one join task. Its few minimum rows are therefore broadcast, its own rows
    are taken out, and only the other vertices take the shuffled join. ``hot_degree=None`` means the caller
    has shown that no vertex can be that large, and a single join is used.
    """
    if hot_degree is None:
        return rows.join(minima.select(key, "m"), key)
    hot = minima.where(F.col("degree") > hot_degree).select(key, "m")
    cold = minima.where(F.col("degree") <= hot_degree).select(key, "m")
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).unionByName(others.join(cold, key))


def _large_star(edges: DataFrame, hot_degree: int | None = HOT_DEGREE) -> DataFrame:
    """Links every neighbour larger than a vertex to the smallest vertex of its neighbourhood."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    minima = both.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("degree")).select(
        "u", F.least("u", "m").alias("m"), "degree"
    )
    return (
        _join_minimum(both, "u", minima, hot_degree)
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame, hot_degree: int | None = HOT_DEGREE) -> DataFrame:
    """Links a vertex and its smaller neighbours to the smallest of them."""
    minima = edges.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("degree"))
    to_min = _join_minimum(edges, "a", minima, hot_degree).select(F.col("b").alias("x"), F.col("m").alias("y"))
    center = minima.select(F.col("a").alias("x"), F.col("m").alias("y"))
    return (
        to_min.unionByName(center)
        .where(F.col("x") != F.col("y"))
        .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
        .distinct()
    )


def _hot_limit(edges: DataFrame, hot_degree: int) -> int | None:
    """The links that make a vertex hot, or None when ``edges`` are too few for any.

    ``edges`` is materialized, so counting is cheap. Both directions of n edges are 2 n
    links, so at most 2 n / limit vertices are hot; the limit rises with n such that
    they can always be broadcast.
    """
    links = 2 * edges.count()
    return max(hot_degree, links // BROADCAST_MAX_ROWS) if links > hot_degree else None


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every vertex points at most once, and only at a vertex that points nowhere.

    Both conditions are tested in one job that stops at the first violation.
    """
    inner = edges.select(F.col("a").alias("b")).distinct()
    points_further = edges.join(inner, "b", "left_semi").select(F.lit(1).alias("bad"))
    points_twice = edges.groupBy("a").count().where(F.col("count") > 1).select(F.lit(1).alias("bad"))
    return points_further.unionAll(points_twice).limit(1).count() == 0


def numbered(ids: DataFrame) -> DataFrame:
    """``(id, number)`` of every row of ``ids``; a smaller ID has a smaller number."""
    return stored(ids.select("id").orderBy("id").withColumn("number", F.monotonically_increasing_id()), "id-numbers")


def connected_components(
    edges: DataFrame, vertices: DataFrame, max_rounds: int = MAX_ROUNDS, hot_degree: int = HOT_DEGREE
) -> DataFrame:
    """``(id, component)`` for every vertex, the component being its smallest connected ID.

    ``edges`` has ``src`` and ``dst`` columns taken as undirected; ``vertices`` has an
    ``id`` column, and a vertex without links is its own component. IDs of any
    ordered type work.
    """
    links = _canonical(edges)
    numbers = None
    if dict(edges.dtypes)["src"] == "string":
        # Links may lead over IDs that are no vertices.
        links = stored(links, "identity-links")
        numbers = numbered(links.select(F.col("a").alias("id")).unionAll(links.select("b")).distinct())
        links = links.join(numbers.toDF("a", "x"), "a").join(numbers.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
    current = stored(links, "small-star")
    for _ in range(max_rounds):
        # Each step reads its input several times, so both are materialized.
        large = stored(_large_star(current, _hot_limit(current, hot_degree)), "large-star")
        current = stored(_small_star(large, _hot_limit(large, hot_degree)), "small-star")
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    pointers = current.select(F.col("a").alias("id"), F.col("b").alias("component"))
    if numbers is not None:
        pointers = (
            pointers.join(numbers.toDF("name", "component"), "component")
            .select(F.col("id").alias("number"), F.col("name").alias("component"))
            .join(numbers, "number")
            .select("id", "component")
        )
    # Callers join the result more than once, so it is materialized as well.
    found = vertices.select("id").distinct().join(pointers, "id", "left")
    return stored(found.select("id", F.coalesce("component", "id").alias("component")), "components")


def component_sizes(components: DataFrame, vertices: DataFrame) -> DataFrame:
    """Per component: its member IDs and the log rows whose primary ID is a member."""
    return (
        components.join(vertices.select("id", "rows"), "id")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("members"), F.sum("rows").cast("bigint").alias("rows"))
    )


def merged_profiles(profiles: DataFrame, components: DataFrame) -> DataFrame:
    """Tag weights summed per component, plus every member ID as a tag of weight 0.

    ``profiles`` are counted per user, so the join carries no row per log row. A user's
    tag may come in several rows.
    """
    member_of = components.select(F.col("id").alias("user_id"), "component")
    weighted = profiles.join(member_of, "user_id").select("component", "tag", "weight")
    members = components.select("component", F.col("id").alias("tag"), F.lit(0).cast("bigint").alias("weight"))
    return (
        weighted.unionByName(members)
        .groupBy("component", "tag")
        .agg(F.sum("weight").cast("bigint").alias("weight"))
    )


def hub_identifiers(edges: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` IDs linked to the most distinct other IDs; ties go to the smaller ID."""
    links = _canonical(edges)
    ends = links.select(F.col("a").alias("id")).unionAll(links.select(F.col("b").alias("id")))
    degrees = ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    best = degrees.orderBy(F.col("degree").desc(), F.col("id").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("degree").desc(), F.col("id").asc()))
    return best.select(rank.cast("int").alias("rank"), "id", "degree")


def component_members(components: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per component: its size and its members' ``(id, name, age)`` sorted by id."""
    detailed = components.join(nodes, "id", "left")
    return detailed.groupBy("component").agg(
        F.count(F.lit(1)).alias("size"),
        F.sort_array(F.collect_list(F.struct("id", "name", "age"))).alias("members"),
    )
