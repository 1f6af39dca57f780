"""DuckDB SQL reference queries for the network layout jobs."""

from chordloom.plans.inputs_sql import (
    ANGLE_COLUMNS,
    EDGES_CTES,
    LAYOUT_CTES,
    NAMED_LAYOUT_CTES,
)


def _single_diagram_ctes(names_query: str, flows_query: str) -> str:
    """Build the layout CTEs for one diagram from queries of node names and (host name, guest name, weight)."""
    return f"""{EDGES_CTES},
    names(name) AS ({names_query}),
    flows(host, guest, value) AS ({flows_query}),
    nodes AS (SELECT 0 AS chart_id, row_number() OVER (ORDER BY name) - 1 AS idx, name,
                     0.9::DOUBLE / count(*) OVER () AS gap
              FROM names),
    cells AS (SELECT 0 AS chart_id, h.idx AS i, g.idx AS j, sum(value)::BIGINT AS value
              FROM (SELECT * FROM flows UNION ALL SELECT guest, host, 0 FROM flows)
              JOIN nodes h ON h.name = host JOIN nodes g ON g.name = guest GROUP BY h.idx, g.idx),
    {NAMED_LAYOUT_CTES}"""


_ARTIST_IDS_QUERY = "SELECT artist_id FROM artists"
_FULL_NETWORK_CTES = _single_diagram_ctes(_ARTIST_IDS_QUERY, "SELECT * FROM partners")
_COUNTRY_FLOWS_QUERY = """
    SELECT coalesce(h.area.name, 'NA'), coalesce(g.area.name, 'NA'), weight
    FROM arcs JOIN artists h ON h.artist_id = src_id JOIN artists g ON g.artist_id = dst_id"""

NETWORK_CHORDS = f"""
WITH {_FULL_NETWORK_CTES}
SELECT chord_rank, source_name AS source_id, target_name AS target_id, source_idx, target_idx,
       source_value AS weight, {ANGLE_COLUMNS}
FROM named_chords"""

NETWORK_NODE_ARCS = f"""
WITH {_FULL_NETWORK_CTES}
SELECT artist_id, idx, degree, degrees.strength, start_angle, end_angle
FROM node_arcs JOIN nodes USING (idx) JOIN degrees ON artist_id = name"""

DIRECTED_CHORDS = f"""
WITH {_single_diagram_ctes(_ARTIST_IDS_QUERY, "SELECT src_id, dst_id, weight FROM arcs")}
SELECT source_name AS source_id, target_name AS target_id, source_value, target_value, {ANGLE_COLUMNS}
FROM named_chords"""

COUNTRY_CHORDS = f"""
WITH {_single_diagram_ctes("SELECT DISTINCT coalesce(area.name, 'NA') FROM artists", _COUNTRY_FLOWS_QUERY)}
SELECT source_name AS source_country, target_name AS target_country, source_value, target_value, {ANGLE_COLUMNS}
FROM named_chords"""

EGO_CHARTS = f"""
WITH {EDGES_CTES},
nodes AS (SELECT artist_id AS chart_id, partner_id AS member_id, 0.15::DOUBLE AS gap,
                 row_number() OVER (PARTITION BY artist_id ORDER BY weight DESC, partner_id) AS idx
          FROM partners QUALIFY idx <= 5
          UNION SELECT artist_id, artist_id, 0.15, 0 FROM partners),
cells AS (SELECT chart_id, x.idx AS i, y.idx AS j, coalesce(weight, 0) AS value
          FROM nodes x JOIN nodes y USING (chart_id)
          LEFT JOIN partners ON artist_id = x.member_id AND partner_id = y.member_id),
vectors AS (SELECT chart_id, i AS idx, list(value ORDER BY j) AS weights FROM cells GROUP BY ALL),
{LAYOUT_CTES}
SELECT chart_id AS centre_id, idx, member_id, weights, strength, start_angle, end_angle
FROM nodes JOIN vectors USING (chart_id, idx) JOIN node_arcs USING (chart_id, idx)"""
