"""DuckDB reference queries for the end-to-end builds."""

from chordloom.plans.inputs_sql import (
    ANGLE_COLUMNS,
    LINEUPS_CTES,
    NAMED_LAYOUT_CTES,
    PAGES_CTES,
    SEARCHES_CTES,
)

NETWORK_DOCUMENTS = f"WITH {LINEUPS_CTES} SELECT * FROM lineup_nodes"

NETWORK_TABLE = f"""
WITH {SEARCHES_CTES}, {PAGES_CTES},
sparse AS (SELECT own_id AS artist_id, list(idx ORDER BY idx) AS idxs, list(weight ORDER BY idx) AS weights
           FROM (SELECT unnest([a_id, b_id]) AS own_id, unnest([b_id, a_id]) AS other_id, weight
                 FROM fetched_edges)
           JOIN members ON members.artist_id = other_id GROUP BY own_id)
SELECT idx, artist_id, name, country, gender, type, city, coalesce(idxs, []) AS partner_idxs,
       coalesce(weights, []) AS partner_weights, coalesce(len(titles), 0) AS number_releases
FROM members LEFT JOIN sparse USING (artist_id) LEFT JOIN fetched_titles USING (artist_id)"""

LINEUP_CHORDS = f"""
WITH {LINEUPS_CTES},
nodes AS (SELECT lineup_id AS chart_id, idx, name, 0.15::DOUBLE AS gap FROM rosters
          QUALIFY count(*) OVER (PARTITION BY lineup_id) * 0.15 < 2 * pi()),
cells AS (SELECT lineup_id AS chart_id, i, j, value FROM lineup_cells),
{NAMED_LAYOUT_CTES}
SELECT chart_id AS lineup_id, chord_rank, source_idx, target_idx, source_name, target_name,
       source_value AS weight, {ANGLE_COLUMNS}
FROM named_chords"""

WRITTEN_NETWORK_CHORDS = f"""
WITH {LINEUPS_CTES},
nodes AS (SELECT lineup_id::VARCHAR AS chart_id, idx, artist_id, name, 0.15::DOUBLE AS gap FROM rosters
          QUALIFY count(*) OVER (PARTITION BY lineup_id) * 0.15 < 2 * pi()
          UNION ALL SELECT 'all', idx, artist_id, name, 0.9::DOUBLE / count(*) OVER () FROM members),
cells AS (SELECT lineup_id::VARCHAR AS chart_id, i, j, value FROM lineup_cells
          UNION ALL SELECT 'all', unnest([a.idx, b.idx]), unnest([b.idx, a.idx]), weight
          FROM fetched_edges JOIN members a ON a.artist_id = a_id JOIN members b ON b.artist_id = b_id),
{NAMED_LAYOUT_CTES}
SELECT c.chart_id AS network, chord_rank, source_idx, target_idx, s.artist_id AS source_id,
       t.artist_id AS target_id, source_name, target_name, source_value AS weight, {ANGLE_COLUMNS}
FROM named_chords c JOIN nodes s ON s.chart_id = c.chart_id AND s.idx = source_idx
JOIN nodes t ON t.chart_id = c.chart_id AND t.idx = target_idx"""


def _json_string(value: str) -> str:
    """Return SQL that encodes ``value`` as an ASCII JSON string, using surrogate pairs for non-BMP characters."""
    escaped = r"""CASE WHEN unicode(c) < 32 THEN lower((to_json(c)::VARCHAR)[2:-2])
                       WHEN unicode(c) < 127 THEN (to_json(c)::VARCHAR)[2:-2]
                       WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
                       ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024) END"""
    characters = f"[{escaped} FOR c IN regexp_extract_all({value}, '(?s).')]"
    return f"""CASE WHEN {value} IS NULL THEN 'null' ELSE concat('"', array_to_string({characters}, ''), '"') END"""


_PROFILE_JSON = " || ".join(
    f"""'"{field}": ' || {_json_string(f"n.{field}")} || ', '\n"""
    for field in ("id", "name", "country", "gender", "type", "city")
)

LINEUP_JSON_CTES = f"""{LINEUPS_CTES},
node_texts AS (SELECT lineup_id, idx,
                      concat('{{', {_PROFILE_JSON}, '"colaborations": [', array_to_string(colaborations, ', '),
                             '], "record_list": [', array_to_string([{_json_string("t")} FOR t IN record_list], ', '),
                             '], "number_releases": ', number_releases, '}}') AS node
               FROM (SELECT artist_id AS id, * FROM lineup_nodes) n),
lineup_texts AS (SELECT lineup_id, count(*) AS node_count,
                        '{{"artists": [' || string_agg(node, ', ' ORDER BY idx) || ']}}' AS body
                 FROM node_texts GROUP BY ALL)"""

PUBLISH_NETWORK_FILES = f"""
WITH {LINEUP_JSON_CTES}
SELECT lineup_id, lineup_id || '/network.json' AS path, node_count, strlen(body) AS byte_count, sha256(body) AS sha256
FROM lineup_texts"""
