"""Building blocks of the DuckDB SQL that states what the report queries return.

The SQL runs over the tables registered as views under their own names
(``bid_log``, ``app_catalog_lines``, …) and serves as an independent check of the
Spark jobs: it is written from the definitions, not from the Spark plans.
"""

from __future__ import annotations

from bidscope.layout import LOG_COLUMNS

_ZERO = {"string": "''", "int": "0", "double": "0.0"}


def normalized_log(name: str = "log", source: str = "bid_log") -> str:
    """A CTE of the log with nulls replaced by '' or 0."""
    cols = ",\n    ".join(f'coalesce("{c}", {_ZERO[t]}) AS "{c}"' for c, t in LOG_COLUMNS)
    return f"{name} AS (\n  SELECT\n    {cols}\n  FROM {source}\n)"


def _conditions(rules: str) -> dict[str, str]:
    billed = "(iseffective = 1 AND isbilling = 1)"
    if rules == "sql":
        origin = "requestmode = 1 AND processnode >= 1"
        valid = "requestmode = 1 AND processnode >= 2"
        joiner = f"{billed} AND isbid = 1"
        suc = f"{billed} AND adorderid <> 0"
        spend = f"{billed} AND iswin = 1"
    else:
        origin = "requestmode = 1 AND processnode IN (1, 2, 3)"
        valid = "requestmode = 1 AND processnode IN (2, 3)"
        joiner = billed
        suc = f"{billed} AND iswin = 1 AND adorderid <> 0"
        spend = f"{billed} AND iswin = 1 AND adorderid <> 0"
    return {
        "origin": origin,
        "valid": valid,
        "ad": "requestmode = 1 AND processnode = 3",
        "joiner": joiner,
        "suc": suc,
        "shower": "requestmode = 2 AND iseffective = 1",
        "cli": "requestmode = 3 AND iseffective = 1",
        "spend": spend,
    }


def metric_sums(rules: str, suffix: str = "") -> list[str]:
    cond = _conditions(rules)
    out = [
        f"CAST(sum(CASE WHEN {cond[m]} THEN 1 ELSE 0 END) AS BIGINT) AS {m}{suffix}"
        for m in ("origin", "valid", "ad", "joiner", "suc", "shower", "cli")
    ]
    for name, price in (("DSPcon", "winprice"), ("DSPcos", "adpayment")):
        out.append(
            f"coalesce(CAST(sum(CASE WHEN {cond['spend']} THEN TRY_CAST({price} AS DECIMAL(28,10)) END)"
            f" AS DOUBLE) / 1000, 0.0) AS {name}{suffix}"
        )
    return out


def row_flags(rules: str) -> list[str]:
    cond = _conditions(rules)
    out = [
        f"CASE WHEN {cond[m]} THEN 1 ELSE 0 END AS {m}"
        for m in ("origin", "valid", "ad", "joiner", "suc", "shower", "cli")
    ]
    for name, price in (("DSPcon", "winprice"), ("DSPcos", "adpayment")):
        out.append(
            f"CASE WHEN ({cond['spend']}) AND isfinite({price}) THEN {price} / 1000 ELSE 0.0 END AS {name}"
        )
    return out


REPORT_TAIL = (
    "origin, valid, ad, joiner, suc, CAST(joiner AS DOUBLE) / NULLIF(suc, 0) AS sucr, "
    "shower, cli, CAST(cli AS DOUBLE) / NULLIF(shower, 0) AS clir, DSPcos, DSPcon"
)


def funnel_sql(
    keys: list[tuple[str, str]], rules: str, source: str = "log", ctes: str = "", log_table: str = "bid_log"
) -> str:
    """A full report query: ``keys`` are (expression, alias) pairs evaluated per row."""
    key_select = ", ".join(f"{expr} AS {alias}" for expr, alias in keys)
    key_names = ", ".join(alias for _, alias in keys)
    group_by = ", ".join(str(i + 1) for i in range(len(keys)))
    with_clause = f"WITH {normalized_log(source=log_table)}" + (f",\n{ctes}" if ctes else "")
    return (
        f"{with_clause},\nagg AS (\n  SELECT {key_select},\n    " + ",\n    ".join(metric_sums(rules))
        + f"\n  FROM {source}\n  GROUP BY {group_by}\n)\nSELECT {key_names}, {REPORT_TAIL} FROM agg"
    )


def not_blank(expr: str) -> str:
    return f"regexp_matches({expr}, '[^\\s]')"


DEVICE_CLASS = "CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END"
INFERRED_OS = (
    "CASE WHEN length(androidid) > 1 THEN 'Android' WHEN length(mac) > 1 THEN 'IOS' ELSE '其他' END"
)


def app_dictionary_cte(dialect: str, name: str = "apps") -> str:
    """The deduplicated app catalog: one (appid, appname) per app ID, the last line winning."""
    if dialect == "tab":
        text = "replace(value, ' ', '-')"
        strip = f"regexp_replace({text}, '\\t+$', '')"
        fields = f"CASE WHEN {strip} = '' AND {text} <> '' THEN [] ELSE string_split({strip}, chr(9)) END"
    else:
        strip = "regexp_replace(value, '\\s+$', '')"
        fields = (
            f"CASE WHEN {strip} = '' AND value <> '' THEN [] "
            f"ELSE regexp_split_to_array({strip}, '\\s+') END"
        )
    return (
        f"{name}_fields AS (SELECT line_no, {fields} AS f FROM app_catalog_lines),\n"
        f"{name}_entries AS (\n  SELECT line_no, f[2] AS appname,\n"
        f"    CASE WHEN contains(f[4], '.') THEN f[4] WHEN contains(f[5], '.') THEN f[5] ELSE f[6] END AS appid\n"
        f"  FROM {name}_fields WHERE len(f) > 5\n),\n"
        f"{name} AS (SELECT appid, arg_max(appname, line_no) AS appname FROM {name}_entries GROUP BY appid)"
    )


def media_expr(catalog_name: str = "apps.appname") -> str:
    return (
        f"CASE WHEN length(log.appname) > 1 THEN log.appname "
        f"WHEN length(log.appid) > 1 THEN coalesce({catalog_name}, '0') ELSE '其他' END"
    )


def primary_id_sql() -> str:
    """DuckDB form of the primary user ID: the first non-blank device ID, prefixed."""
    from bidscope.layout import ID_COLUMNS

    terms = ", ".join(f"CASE WHEN {not_blank(c)} THEN '{p}: ' || {c} END" for c, p in ID_COLUMNS)
    return f"coalesce({terms})"


def all_ids_sql() -> str:
    from bidscope.layout import ID_COLUMNS

    terms = ", ".join(f"CASE WHEN {not_blank(c)} THEN '{p}: ' || {c} END" for c, p in ID_COLUMNS)
    return f"list_filter([{terms}], lambda x: x IS NOT NULL)"


_DOUBLE_RULE = (
    "CASE WHEN NOT regexp_full_match({t}, '[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)') "
    "THEN 0.0 WHEN {t} LIKE '%NaN' THEN 'NaN'::DOUBLE WHEN {t} LIKE '-%Infinity' THEN '-Infinity'::DOUBLE "
    "WHEN {t} LIKE '%Infinity' THEN 'Infinity'::DOUBLE "
    "ELSE coalesce(TRY_CAST(regexp_replace({t}, '[dDfF]$', '') AS DOUBLE), "
    "CASE WHEN {t} LIKE '-%' THEN '-Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END) END"
)


def parse_double_sql(expr: str) -> str:
    """DuckDB form of the ingest double rule applied to ``expr`` (null as '')."""
    trimmed = f"regexp_replace(coalesce({expr}, ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return "(" + _DOUBLE_RULE.format(t=trimmed) + ")"


GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def geohash_ctes(source: str, name: str = "cells") -> str:
    """CTEs adding ``geohash`` to ``source`` rows that carry long_value and lat_value."""
    bits = 20
    top = (1 << bits) - 1
    inter = " | ".join(
        f"(((gx >> {i}) & 1) << {2 * i + 1}) | (((gy >> {i}) & 1) << {2 * i})" for i in range(bits)
    )
    chars = " || ".join(
        f"substr('{GEOHASH_ALPHABET}', CAST(((code >> {40 - 5 * (k + 1)}) & 31) AS INTEGER) + 1, 1)"
        for k in range(8)
    )
    return (
        f"{name}_xy AS (SELECT *, CAST(least(floor((long_value + 180) / 360 * {1 << bits}), {top}) AS BIGINT) AS gx, "
        f"CAST(least(floor((lat_value + 90) / 180 * {1 << bits}), {top}) AS BIGINT) AS gy FROM {source}),\n"
        f"{name}_code AS (SELECT *, ({inter}) AS code FROM {name}_xy),\n"
        f"{name} AS (SELECT * EXCLUDE (gx, gy, code), {chars} AS geohash FROM {name}_code)"
    )


def in_bounds_cte(source: str = "log", name: str = "points", keep: str = "*") -> str:
    return (
        f"{name}_parsed AS (SELECT {keep}, {parse_double_sql('long')} AS long_value, "
        f"{parse_double_sql('lat')} AS lat_value FROM {source}),\n"
        f"{name} AS (SELECT * FROM {name}_parsed WHERE NOT isnan(long_value) AND NOT isnan(lat_value) "
        "AND long_value BETWEEN 73 AND 135 AND lat_value BETWEEN 3 AND 54)"
    )


def reply_areas_cte(name: str = "answers") -> str:
    """Stored replies with their business-area names, as in the Spark job."""
    path = "'$.regeocode.addressComponent.businessAreas'"
    status = "json_extract_string(body, '$.status')"
    names = (
        f"list_filter(list_transform(json_extract(body, {path} || '[*]'), "
        "lambda x: CASE WHEN json_type(x) = 'OBJECT' AND json_type(x, '$.name') = 'VARCHAR' "
        "THEN json_extract_string(x, '$.name') END), lambda n: n IS NOT NULL AND n <> '')"
    )
    ok = (
        f"regexp_full_match(coalesce({status}, ''), '[+-]?[0-9]+') AND TRY_CAST({status} AS HUGEINT) <> 0 "
        f"AND json_type(body, {path}) = 'ARRAY'"
    )
    return (
        f"{name}_valid AS (SELECT request_id, long, lat, body FROM geo_replies WHERE json_valid(body)),\n"
        f"{name} AS (\n"
        f"  SELECT request_id, long, lat, CASE WHEN {ok} THEN {names} ELSE [] END AS areas FROM {name}_valid\n"
        f"  UNION ALL SELECT request_id, long, lat, CAST([] AS VARCHAR[]) FROM geo_replies WHERE NOT json_valid(body)\n"
        ")"
    )


def refreshed_cache_ctes() -> str:
    """CTEs ``misses`` and ``refreshed`` (the area cache after geocoding the misses)."""
    return (
        f"{in_bounds_cte('log', 'points', 'long, lat')},\n{geohash_ctes('points', 'cells')},\n"
        "misses AS (\n"
        "  SELECT geohash, long_value, lat_value FROM (\n"
        "    SELECT geohash, long_value, lat_value, row_number() OVER (PARTITION BY geohash ORDER BY long_value, lat_value) AS r\n"
        "    FROM cells WHERE geohash NOT IN (SELECT geohash FROM area_cache WHERE areas <> '')\n"
        "  ) WHERE r = 1\n"
        "),\n"
        f"{reply_areas_cte()},\n"
        f"parsed_answers AS (SELECT request_id, {parse_double_sql('long')} AS long_value, "
        f"{parse_double_sql('lat')} AS lat_value, areas FROM answers),\n"
        "filled AS (\n"
        "  SELECT geohash, array_to_string(arg_min(areas, request_id), ',') AS areas\n"
        "  FROM misses JOIN parsed_answers USING (long_value, lat_value) GROUP BY geohash\n"
        "),\n"
        "refreshed AS (\n"
        "  SELECT geohash, areas FROM area_cache WHERE geohash NOT IN (SELECT geohash FROM filled)\n"
        "  UNION ALL SELECT geohash, areas FROM filled\n"
        ")"
    )


def identified_cte(name: str = "ids") -> str:
    return f"{name} AS (SELECT * FROM (SELECT *, {primary_id_sql()} AS user_id FROM log) WHERE user_id IS NOT NULL)"


def area_tag_rows_cte(name: str = "area_tags") -> str:
    """CTE of business-area tag rows (sessionid, user_id, tag, weight); needs ``refreshed`` and ``ids``."""
    return (
        f"{in_bounds_cte('ids', 'id_points', 'sessionid, user_id, long, lat')},\n"
        f"{geohash_ctes('id_points', 'id_cells')},\n"
        f"{name} AS (\n"
        "  SELECT sessionid, user_id, tag, CAST(1 AS BIGINT) AS weight FROM (\n"
        "    SELECT sessionid, user_id, unnest(list_filter(string_split(refreshed.areas, ','), lambda n: n <> '')) AS tag\n"
        "    FROM id_cells JOIN refreshed USING (geohash)\n"
        "  )\n"
        ")"
    )


def keyword_rows_cte(name: str = "keyword_rows", keep: bool = True) -> str:
    op = "IN" if keep else "NOT IN"
    return (
        f"{name} AS (\n"
        "  SELECT sessionid, user_id, 'K' || token AS tag, CAST(1 AS BIGINT) AS weight FROM (\n"
        "    SELECT sessionid, user_id, unnest(string_split(keywords, '|')) AS token FROM ids\n"
        f"  ) WHERE length(token) BETWEEN 3 AND 8 AND token {op} (SELECT DISTINCT value FROM keyword_list)\n"
        ")"
    )


def row_tag_rows_cte(name: str = "row_tag_rows") -> str:
    tags = [
        "CASE WHEN adspacetype > 0 THEN printf('LC%02d', adspacetype) END",
        f"CASE WHEN {not_blank('adspacetypename')} THEN 'LN' || adspacetypename END",
        f"CASE WHEN {not_blank('appname')} THEN 'APP' || appname END",
        "'CN' || CAST(adplatformproviderid AS VARCHAR)",
        "CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003' ELSE 'D00010004' END",
        "CASE networkmannername WHEN 'WIFI' THEN 'D00020001' WHEN '4G' THEN 'D00020002' WHEN '3G' THEN 'D00020003' "
        "WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END",
        "CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002' WHEN '电信' THEN 'D00030003' "
        "ELSE 'D00030004' END",
        f"CASE WHEN {not_blank('provincename')} THEN 'ZP' || provincename END",
        f"CASE WHEN {not_blank('cityname')} THEN 'ZC' || cityname END",
    ]
    return (
        f"{keyword_rows_cte()},\n"
        f"{name} AS (\n"
        "  SELECT sessionid, user_id, tag, CAST(1 AS BIGINT) AS weight FROM (\n"
        f"    SELECT sessionid, user_id, unnest([{', '.join(tags)}]) AS tag FROM ids\n"
        "  ) WHERE tag IS NOT NULL\n"
        "  UNION ALL SELECT * FROM keyword_rows\n"
        ")"
    )


def profile_ctes() -> str:
    """CTEs through ``profiles`` (user_id, tag, weight), from the normalized log."""
    return (
        f"{normalized_log()},\n{identified_cte()},\n{row_tag_rows_cte()},\n{refreshed_cache_ctes()},\n"
        f"{area_tag_rows_cte()},\n"
        "profiles AS (\n"
        "  SELECT user_id, tag, CAST(sum(weight) AS BIGINT) AS weight FROM (\n"
        "    SELECT user_id, tag, weight FROM row_tag_rows UNION ALL SELECT user_id, tag, weight FROM area_tags\n"
        "  ) GROUP BY 1, 2\n"
        "),\n"
        "packed AS (\n"
        "  SELECT user_id, string_agg(tag || ',' || CAST(weight AS VARCHAR), ',' ORDER BY tag) AS tags\n"
        "  FROM profiles GROUP BY 1\n"
        ")"
    )


def components_ctes(edges: str, vertices: str, name: str = "components") -> str:
    """Connected components by recursive reachability: each vertex's smallest reachable vertex."""
    return (
        f"und AS (SELECT src AS a, dst AS b FROM {edges} UNION SELECT dst AS a, src AS b FROM {edges}),\n"
        f"reach(id, comp) AS (SELECT id, id FROM {vertices} UNION SELECT und.b, reach.comp FROM reach JOIN und ON reach.id = und.a),\n"
        f"{name} AS (SELECT id, min(comp) AS component FROM reach GROUP BY id)"
    )
