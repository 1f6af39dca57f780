"""DuckDB reference queries for the intermediate pipeline stages."""

from chordloom.plans.builds_sql import LINEUP_JSON_CTES
from chordloom.plans.directory_sql import DISPLAY_LABEL_COLUMNS
from chordloom.plans.inputs_sql import (
    CHART_LAYOUT_CTES,
    CREDITS_CTES,
    EDGES_CTES,
    LATEST_SAVE_LAYOUT_CTES,
    LINEUPS_CTES,
    PAGES_CTES,
    SEARCHES_CTES,
)

_RELEASE_COLUMNS = "owner_id, release_pos, release_id, title"
_CREDIT_COLUMNS = (
    "owner_id, release_pos, medium_pos, track_pos, credit_pos, title, credited_id"
)
_ENDPOINT_COLUMNS = (
    "least(source_idx, target_idx) AS i, greatest(source_idx, target_idx) AS j"
)
_MIRROR_CELL_JOIN = """cell_arcs fwd JOIN cell_arcs rev
    ON rev.chart_id = fwd.chart_id AND rev.i = fwd.j AND rev.j = fwd.i AND fwd.value + rev.value > 0"""

BEST_HIT = f"""
WITH {SEARCHES_CTES}
SELECT lineup_id, list_pos, search_id, query_text, items[1].id AS artist_id,
       CASE WHEN fault IS NOT NULL THEN 'no_readable_search' WHEN len(items) = 0 THEN 'no_hits'
            WHEN artist_id IS NULL THEN 'no_id' END AS reason
FROM searches
QUALIFY row_number() OVER (PARTITION BY lineup_id, list_pos
                           ORDER BY fault IS NOT NULL, fetched_at DESC, search_id DESC) = 1"""

PROJECT_PROFILE = f"""
WITH {SEARCHES_CTES}
SELECT lineup_id, list_pos, artist_id, name, country, gender, type, city, score FROM resolved"""

CLASSIFY_ENTITY = f"WITH {SEARCHES_CTES} SELECT * FROM nominees"

INDEX_ROSTER = f"WITH {SEARCHES_CTES} SELECT idx, artist_id, name, lineup_id, list_pos FROM members"

RECODE_LABELS = f"WITH {SEARCHES_CTES} SELECT lineup_id, list_pos, artist_id, {DISPLAY_LABEL_COLUMNS} FROM nominees p"

ATTACH_CATALOG = f"SELECT DISTINCT {_RELEASE_COLUMNS} FROM releases JOIN artists ON artist_id = owner_id"

UNION_BATCHES = f"""
WITH {PAGES_CTES}
SELECT DISTINCT {_RELEASE_COLUMNS}, 0::BIGINT AS batch_pos FROM releases UNION ALL SELECT {_RELEASE_COLUMNS}, 1 FROM fetched"""

RELEASE_COUNT = f"WITH {CREDITS_CTES} SELECT owner_id, count(*) AS number_releases FROM stored GROUP BY ALL"

RECORD_LIST = f"WITH {PAGES_CTES} SELECT artist_id AS owner_id, titles AS record_list FROM fetched_titles"

REQUIRE_RECORDING = (
    f"WITH {CREDITS_CTES} SELECT {_CREDIT_COLUMNS} FROM credits WHERE has_recording"
)

DROP_SELF_CREDITS = f"WITH {CREDITS_CTES} SELECT {_CREDIT_COLUMNS} FROM guests"

KEEP_ROSTER_CREDITS = f"WITH {CREDITS_CTES} SELECT {_CREDIT_COLUMNS} FROM guests JOIN artists ON artist_id = credited_id"

PAIR_EVIDENCE = f"WITH {EDGES_CTES} SELECT DISTINCT src_id, dst_id, title FROM mentions WHERE title IS NOT NULL"

SYMMETRIZE = f"""
WITH {EDGES_CTES}
SELECT a_id, b_id, count(DISTINCT title) FILTER (src_id = a_id) AS forward,
       count(DISTINCT title) FILTER (src_id = b_id) AS backward, count(DISTINCT (src_id, title)) AS weight
FROM mentions WHERE title IS NOT NULL GROUP BY ALL"""

LABEL_EDGES = f"""
WITH {SEARCHES_CTES}, {PAGES_CTES}
SELECT a_id, b_id, a.name AS a_name, b.name AS b_name, weight
FROM fetched_edges JOIN members a ON a.artist_id = a_id JOIN members b ON b.artist_id = b_id"""

WEIGHT_VECTOR = f"WITH {LINEUPS_CTES} SELECT lineup_id, idx, artist_id, colaborations FROM lineup_nodes"

COMPLETE_PAIRS = f"WITH {LINEUPS_CTES} SELECT * FROM lineup_cells"

ENRICH_NODES = f"""
WITH {SEARCHES_CTES}, {PAGES_CTES}
SELECT idx, artist_id, name, coalesce(titles, []) AS record_list, coalesce(len(titles), 0) AS number_releases
FROM members LEFT JOIN fetched_titles USING (artist_id)"""

NEST_DOCUMENT = f"WITH {LINEUP_JSON_CTES} SELECT lineup_id, body FROM lineup_texts"

WRITE_NETWORK = f"WITH {LINEUPS_CTES} SELECT * FROM lineup_nodes"

NODE_STRENGTH = (
    f"WITH {CHART_LAYOUT_CTES} SELECT chart_id, idx, strength FROM strengths"
)

TOTAL_SCALE = f"WITH {CHART_LAYOUT_CTES} SELECT chart_id, n, total, unit AS radians_per_unit FROM scales"

NODE_INTERVALS = f"""
WITH {CHART_LAYOUT_CTES} SELECT chart_id, idx, units_before, start_angle, end_angle FROM node_arcs"""

LOWER_HALF = f"WITH {CHART_LAYOUT_CTES} SELECT chart_id, idx, lower_half FROM node_arcs"

INTERVAL_ANCHORS = f"""
WITH {CHART_LAYOUT_CTES}
SELECT chart_id, idx, (start_angle + end_angle) / 2 AS mid, 350 + 208 * sin(mid) AS x, 415 - 208 * cos(mid) AS y
FROM node_arcs"""

ROTATE_PARTNERS = f"""
WITH {CHART_LAYOUT_CTES}
SELECT chart_id, i, j, row_number() OVER (PARTITION BY chart_id, i ORDER BY j >= i, j DESC) - 1 AS slot
FROM cells QUALIFY value > 0"""

CELL_INTERVALS = f"""
WITH {CHART_LAYOUT_CTES}
SELECT fwd.chart_id, fwd.i, fwd.j, fwd.value, fwd.start_angle, fwd.end_angle FROM {_MIRROR_CELL_JOIN}"""

MIRROR_CELLS = f"""
WITH {CHART_LAYOUT_CTES}
SELECT fwd.chart_id, fwd.i, fwd.j, fwd.start_angle AS fwd_start, rev.start_angle AS rev_start,
       fwd.end_angle AS fwd_end, rev.end_angle AS rev_end
FROM {_MIRROR_CELL_JOIN} WHERE fwd.i <= fwd.j"""

NONZERO_PAIRS = f"""
WITH {CHART_LAYOUT_CTES}
SELECT fwd.chart_id, fwd.i, fwd.j, fwd.value AS fwd_value, rev.value AS rev_value
FROM {_MIRROR_CELL_JOIN} WHERE fwd.i <= fwd.j"""

ORIENT_PAIRS = f"""
WITH {CHART_LAYOUT_CTES} SELECT chart_id, source_idx, source_value, target_idx, target_value FROM chords"""

RANK_PAIRS = f"""
WITH {CHART_LAYOUT_CTES}
SELECT chart_id, chord_rank, {_ENDPOINT_COLUMNS}, (source_value + target_value) / 2 AS mean_value FROM chords"""

PAIR_KEY = f"""
WITH {CHART_LAYOUT_CTES}
SELECT chart_id, {_ENDPOINT_COLUMNS}, 'linkGrad-' || source_idx || '-' || target_idx AS chord_key FROM chords"""

NODE_CARDS = f"""
WITH {LATEST_SAVE_LAYOUT_CTES}
SELECT chart_id, idx, strength, start_angle, end_angle, lower_half, name, gender, city, country, number_releases
FROM node_arcs JOIN nodes USING (chart_id, idx)"""
