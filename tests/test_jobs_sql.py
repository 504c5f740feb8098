"""Ingest, lookup, location, profile and identity jobs equal their DuckDB statements."""

import pytest

from bidscope.plans import clicks as C
from bidscope.plans import geo as G
from bidscope.plans import identity as I
from bidscope.plans import ingest as N
from bidscope.plans import lookups as L
from bidscope.plans import profiles as P
from bidscope.plans import streams as S
from tests.compare import assert_same

CASES = [
    (N.ingest_log_lines, N.INGEST_LOG_LINES_SQL),
    (N.rejected_log_lines, N.REJECTED_LOG_LINES_SQL),
    (N.ingest_coercion_counts, N.INGEST_COERCION_COUNTS_SQL),
    (L.app_dictionary_tab, L.APP_DICTIONARY_TAB_SQL),
    (L.app_dictionary_whitespace, L.APP_DICTIONARY_WHITESPACE_SQL),
    (L.keyword_words, L.KEYWORD_WORDS_SQL),
    (L.media_names, L.MEDIA_NAMES_SQL),
    (L.dictionary_publish, L.DICTIONARY_PUBLISH_SQL),
    (G.in_bounds_points, G.IN_BOUNDS_POINTS_SQL),
    (G.geohash_cells, G.GEOHASH_CELLS_SQL),
    (G.cell_areas, G.CELL_AREAS_SQL),
    (G.area_cache_misses, G.AREA_CACHE_MISSES_SQL),
    (G.reply_areas, G.REPLY_AREAS_SQL),
    (G.area_cache_refresh, G.AREA_CACHE_REFRESH_SQL),
    (G.business_area_tags, G.BUSINESS_AREA_TAGS_SQL),
    (G.area_visit_counts, G.AREA_VISIT_COUNTS_SQL),
    (P.primary_ids, P.PRIMARY_IDS_SQL),
    (P.all_ids, P.ALL_IDS_SQL),
    (P.row_tags, P.ROW_TAGS_SQL),
    (P.keyword_tags, P.KEYWORD_TAGS_SQL),
    (P.keyword_tags_drop, P.KEYWORD_TAGS_DROP_SQL),
    (P.app_tags_with_fallback, P.APP_TAGS_WITH_FALLBACK_SQL),
    (P.user_profiles, P.USER_PROFILES_SQL),
    (P.packed_profiles, P.PACKED_PROFILES_SQL),
    (P.profile_preview, P.PROFILE_PREVIEW_SQL),
    (P.tag_audience_sizes, P.TAG_AUDIENCE_SIZES_SQL),
    (P.profile_history_rollup, P.PROFILE_HISTORY_ROLLUP_SQL),
    (P.profile_store_upsert, P.PROFILE_STORE_UPSERT_SQL),
    (P.daily_profiles, P.DAILY_PROFILES_SQL),
    (I.identity_vertices, I.IDENTITY_VERTICES_SQL),
    (I.identity_edges, I.IDENTITY_EDGES_SQL),
    (I.hub_identifiers, I.HUB_IDENTIFIERS_SQL),
    (I.device_components, I.DEVICE_COMPONENTS_SQL),
    (I.component_sizes, I.COMPONENT_SIZES_SQL),
    (I.merged_profiles, I.MERGED_PROFILES_SQL),
    (I.merged_profile_store, I.MERGED_PROFILE_STORE_SQL),
    (I.node_components, I.NODE_COMPONENTS_SQL),
    (C.click_attribution, C.CLICK_ATTRIBUTION_SQL),
    (C.reach_frequency_report, C.REACH_FREQUENCY_REPORT_SQL),
    (C.lookalike_audience, C.LOOKALIKE_AUDIENCE_SQL),
    (S.order_spend_pacing, S.ORDER_SPEND_PACING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)
