"""Audience taggers: each log row gives zero or more weighted tags.

A tagger is a Column holding ``array<struct<tag: string, weight: bigint>>`` for the
row, so any number of taggers run in one projection and one ``inline``: the rows
never leave the JVM. The ``tag_*`` functions give the text of a plain tag, which
``single`` makes a tagger. Tags that need a lookup (keywords, app catalog, business
areas) are joins, added by the functions below.

Matching is exact and case-sensitive; values are not trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.functions.text import not_blank
from bidscope.operators.geo import split_areas
from bidscope.operators.joins import bounded_broadcast, fits_broadcast
from bidscope.sources.tables import stored

TAG_ARRAY = "array<struct<tag:string,weight:bigint>>"

# Operating-system codes for client 1, 2, 3 and anything else.
CLIENT_CODES = ["D00010001", "D00010002", "D00010003", "D00010004"]
# Network codes for WIFI, 4G, 3G, 2G and anything else.
NETWORK_NAMES = ["WIFI", "4G", "3G", "2G"]
NETWORK_CODES = ["D00020001", "D00020002", "D00020003", "D00020004", "D00020005"]
# Carrier codes for 移动 (China Mobile), 联通 (China Unicom), 电信 (China Telecom) and anything else.
CARRIER_NAMES = ["移动", "联通", "电信"]
CARRIER_CODES = ["D00030001", "D00030002", "D00030003", "D00030004"]

# Keywords count when they have 3 to 8 code points.
KEYWORD_MIN, KEYWORD_MAX = 3, 8


def single(tag: Column, weight: int = 1) -> Column:
    """A tagger giving ``tag`` with ``weight``, or no tag when ``tag`` is null."""
    entry = F.struct(tag.alias("tag"), F.lit(weight).cast("bigint").alias("weight"))
    return F.when(tag.isNotNull(), F.array(entry)).otherwise(F.array().cast(TAG_ARRAY))


def _prefixed_unless_blank(prefix: str, column: str) -> Column:
    return F.when(not_blank(column), F.concat(F.lit(prefix), F.col(column)))


def _coded(column: str, values: Sequence, codes: Sequence[str]) -> Column:
    expr = None
    for v, code in zip(values, codes):
        expr = F.when(F.col(column) == v, code) if expr is None else expr.when(F.col(column) == v, code)
    return expr.otherwise(codes[-1])


def tag_slot_type() -> Column:
    """``LC`` + the ad slot type, at least two digits (LC01, LC10, LC100), when above 0."""
    t = F.col("adspacetype")
    return F.when(t > 0, F.format_string("LC%02d", t))


def tag_slot_name() -> Column:
    return _prefixed_unless_blank("LN", "adspacetypename")


def tag_app() -> Column:
    """``APP`` + the app name, unless blank."""
    return _prefixed_unless_blank("APP", "appname")


def tag_channel() -> Column:
    """``CN`` + the ad platform provider, always."""
    return F.concat(F.lit("CN"), F.col("adplatformproviderid").cast("string"))


def tag_os() -> Column:
    return _coded("client", [1, 2, 3], CLIENT_CODES)


def tag_network() -> Column:
    return _coded("networkmannername", NETWORK_NAMES, NETWORK_CODES)


def tag_carrier() -> Column:
    return _coded("ispname", CARRIER_NAMES, CARRIER_CODES)


def tag_province() -> Column:
    return _prefixed_unless_blank("ZP", "provincename")


def tag_city() -> Column:
    return _prefixed_unless_blank("ZC", "cityname")


def standard_tags() -> list[Column]:
    """The tags that need no lookup; each is null where a row does not have it."""
    return [
        tag_slot_type(), tag_slot_name(), tag_app(), tag_channel(), tag_os(), tag_network(), tag_carrier(), tag_province(), tag_city(),
    ]


def apply_taggers(rows: DataFrame, taggers: Sequence[Column], keys: Sequence[str]) -> DataFrame:
    """``keys`` plus one ``(tag, weight)`` row per tag that ``taggers`` give each row."""
    tags = F.concat(*[F.coalesce(t, F.array().cast(TAG_ARRAY)) for t in taggers])
    return rows.select(*keys, F.inline(tags))


def keyword_tokens(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` plus each ``|``-separated keyword token of 3 to 8 code points."""
    token = F.explode(F.split(F.coalesce(F.col("keywords"), F.lit("")), r"\|", -1)).alias("token")
    return rows.select(*keys, token).where(F.length("token").between(KEYWORD_MIN, KEYWORD_MAX))


def tag_keywords(
    rows: DataFrame, words: DataFrame, keys: Sequence[str], words_bound: int | None = None, mode: str = "keep"
) -> DataFrame:
    """``K`` + each keyword token, once per occurrence.

    ``mode="keep"`` counts tokens that are in the word list; ``mode="drop"`` uses the
    list as stop words and counts the tokens that are not.
    """
    if mode not in ("keep", "drop"):
        raise ValueError(f"mode must be 'keep' or 'drop', not {mode!r}")
    listed = bounded_broadcast(words.select(F.col("word").alias("token")), words_bound)
    how = "left_semi" if mode == "keep" else "left_anti"
    matched = keyword_tokens(rows, keys).join(listed, "token", how)
    return matched.select(
        *keys, F.concat(F.lit("K"), F.col("token")).alias("tag"), F.lit(1).cast("bigint").alias("weight")
    )


def tag_app_with_fallback(
    rows: DataFrame, apps: DataFrame, keys: Sequence[str], apps_bound: int | None = None
) -> DataFrame:
    """``APP`` + the app name; for a blank name and a non-blank app ID, ``APP`` + the
    catalog name of the ID, or the ID itself when the catalog lacks it."""
    lookup = bounded_broadcast(apps.select("appid", F.col("appname").alias("_catalog_name")), apps_bound)
    joined = rows.join(lookup, "appid", "left")
    name = (
        F.when(not_blank("appname"), F.col("appname"))
        .when(not_blank("appid"), F.coalesce(F.col("_catalog_name"), F.col("appid")))
    )
    tag = F.concat(F.lit("APP"), name)
    return joined.where(name.isNotNull()).select(*keys, tag.alias("tag"), F.lit(1).cast("bigint").alias("weight"))


def _candidates(rows: DataFrame, keys: Sequence[str], cell: Column | None = None) -> DataFrame:
    """A row for each plain ``tag``, each keyword ``token`` and the ``cell`` of every row.

    The other two columns are null. The rows are read once.
    """
    none = F.lit(None).cast("string")
    keywords = F.coalesce(F.col("keywords"), F.lit(""))
    parts = [(tag, none, none) for tag in standard_tags()] + [(none, keywords, none)]
    if cell is not None:
        parts.append((none, none, cell))
    structs = [F.struct(tag.alias("tag"), line.alias("_line"), place.alias("cell")) for tag, line, place in parts]
    found = rows.select(*keys, F.inline(F.array(*structs))).where("tag is not null or _line is not null or cell is not null")
    tokens = F.when(F.col("_line").isNotNull(), F.split("_line", r"\|", -1)).otherwise(F.array(none))
    return found.select(*keys, "tag", "cell", F.explode(tokens).alias("token")).where(
        F.col("token").isNull() | F.length("token").between(KEYWORD_MIN, KEYWORD_MAX)
    )


# Join keys shared out among candidates that need no lookup.
SPREAD = 65_536


def tag_rows(rows: DataFrame, keys: Sequence[str], words: DataFrame, words_bound: int | None = None) -> DataFrame:
    """Every plain tag and listed keyword tag of every row, weight 1, in one pass."""
    # Plain tags have nothing to look up. Their keys differ, or a shuffled join would
    # send them all to one task; no token has a "|".
    nothing = F.concat(F.lit("|"), F.pmod(F.xxhash64(*keys, "tag"), F.lit(SPREAD)).cast("string"))
    candidates = _candidates(rows, keys).withColumn("_key", F.coalesce("token", nothing))
    listed = words.select(F.col("word").alias("_key"), F.lit(True).alias("_listed"))
    return (
        candidates.join(bounded_broadcast(listed, words_bound), "_key", "left")
        .where(F.col("token").isNull() | F.col("_listed"))
        .select(*keys, F.coalesce("tag", F.concat(F.lit("K"), F.col("token"))).alias("tag"), F.lit(1).cast("bigint").alias("weight"))
    )


def counted_tags(
    rows: DataFrame, words: DataFrame, cells: DataFrame, words_bound: int | None = None, cells_bound: int | None = None
) -> DataFrame:
    """``(user_id, tag, weight)`` of the plain tags, listed keywords and business areas.

    ``cells`` (``geohash``, ``areas``) names the areas of each row's ``cell``. Tags,
    keywords and cells are counted per user first, so the lookups see each once. A tag may
    come in several rows.

    Lookups small enough to broadcast name all counts in one pass. Otherwise the counts are
    read for each kind of tag, so that plain tags stay out of the shuffles of the joins.
    """
    counted = stored(
        _candidates(rows, ["user_id"], F.col("cell")).groupBy("user_id", "tag", "token", "cell").agg(F.count("*").alias("weight")),
        "tag-counts",
    )
    areas = bounded_broadcast(cells.select(F.col("geohash").alias("cell"), "areas"), cells_bound)
    keyword = F.concat(F.lit("K"), F.col("token"))
    if fits_broadcast(words_bound) and fits_broadcast(cells_bound):
        listed = words.select(F.col("word").alias("token"), F.lit(True).alias("listed")).distinct()
        named = counted.join(F.broadcast(listed), "token", "left").join(areas, "cell", "left")
        names = F.when(F.col("tag").isNotNull(), F.array("tag")).when(F.col("listed"), F.array(keyword)).otherwise(split_areas(F.col("areas")))
        return named.select("user_id", F.explode(names).alias("tag"), "weight")
    listed = bounded_broadcast(words.select(F.col("word").alias("token")), words_bound)
    keywords = counted.where("token is not null").join(listed, "token", "left_semi")
    located = counted.where("cell is not null").join(areas, "cell")
    return (
        counted.where("tag is not null").select("user_id", "tag", "weight")
        .unionByName(keywords.select("user_id", keyword.alias("tag"), "weight"))
        .unionByName(located.select("user_id", F.explode(split_areas(F.col("areas"))).alias("tag"), "weight"))
    )
