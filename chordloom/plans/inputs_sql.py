"""Common table expressions that the SQL statements of several jobs share (DuckDB dialect).

The SQL favours the obvious over the fast, and shares no code with the jobs that it checks.
"""

CREDITS_CTES = """
stored AS (SELECT DISTINCT ON (owner_id, release_pos) * FROM releases),
discs AS (SELECT * EXCLUDE (media), unnest(media) AS disc, generate_subscripts(media, 1) - 1 AS medium_pos
          FROM stored),
tracks AS (SELECT * EXCLUDE (disc), unnest(disc.tracks) AS track,
                  generate_subscripts(disc.tracks, 1) - 1 AS track_pos
           FROM discs),
credits AS (SELECT * EXCLUDE (track), unnest(track.artist_credit).artist.id AS credited_id,
                   generate_subscripts(track.artist_credit, 1) - 1 AS credit_pos,
                   coalesce(cardinality(track.recording) > 0, false) AS has_recording,
                   track.recording['id'] AS song_id
            FROM tracks),
guests AS (SELECT * FROM credits WHERE has_recording AND credited_id <> owner_id)"""

EDGES_CTES = f"""{CREDITS_CTES},
mentions AS (SELECT *, owner_id AS src_id, credited_id AS dst_id,
                    least(owner_id, credited_id) AS a_id, greatest(owner_id, credited_id) AS b_id
             FROM guests
             WHERE owner_id IN (SELECT artist_id FROM artists)
               AND credited_id IN (SELECT artist_id FROM artists)),
arcs AS (SELECT src_id, dst_id, a_id, b_id, count(DISTINCT title) AS weight
         FROM mentions WHERE title IS NOT NULL GROUP BY ALL),
edges AS (SELECT a_id, b_id, sum(weight)::BIGINT AS weight FROM arcs GROUP BY ALL),
partners AS (SELECT a_id AS artist_id, b_id AS partner_id, weight FROM edges
             UNION ALL SELECT b_id, a_id, weight FROM edges),
degrees AS (SELECT artist_id, count(weight) AS degree, coalesce(sum(weight), 0)::BIGINT AS strength
            FROM artists LEFT JOIN partners USING (artist_id) GROUP BY ALL)"""


def _decode_json_query(table: str, array_field: str, element: str) -> str:
    """Distinct rows of ``table`` with their ``fault`` and the body's array as ``items``."""
    return f"""
    SELECT *, CASE WHEN coalesce(body, '') = '' THEN 'no_body'
                   WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
                   WHEN json_type(doc, '$.{array_field}') IS DISTINCT FROM 'ARRAY' THEN 'no_array'
              END AS fault,
           from_json(json_extract(doc, '$.{array_field}'), '[{element}]') AS items
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM (SELECT DISTINCT * FROM {table}))"""


_HIT_SCHEMA = """{"id": "VARCHAR", "name": "VARCHAR", "type": "VARCHAR", "gender": "VARCHAR", "score": "BIGINT",
           "area": {"name": "VARCHAR"}, "begin-area": {"name": "VARCHAR"}}"""

SEARCHES_CTES = f"""
searches AS ({_decode_json_query("search_responses", "artists", _HIT_SCHEMA)}),
hits AS (SELECT search_id, hit_pos, lineup_id, list_pos, query_text, hit.id AS artist_id, hit.name AS name,
                hit.type AS type, hit.gender AS gender, hit.area.name AS country,
                hit."begin-area".name AS city, hit.score AS score, fetched_at
         FROM (SELECT *, unnest(items) AS hit, generate_subscripts(items, 1) - 1 AS hit_pos FROM searches)),
deciding AS (SELECT * FROM searches WHERE fault IS NULL
             QUALIFY row_number() OVER (PARTITION BY lineup_id, list_pos
                                        ORDER BY fetched_at DESC, search_id DESC) = 1),
resolved AS (SELECT * FROM hits
             WHERE hit_pos = 0 AND artist_id IS NOT NULL AND search_id IN (SELECT search_id FROM deciding)),
nominees AS (SELECT lineup_id, list_pos, artist_id, name, country,
                    CASE WHEN r.type = 'Person' THEN r.gender ELSE 'NA' END AS gender,
                    CASE WHEN r.type = 'Person' THEN 'author' ELSE r.type END AS type, city
             FROM resolved r),
rosters AS (SELECT lineup_id, row_number() OVER (PARTITION BY lineup_id ORDER BY list_pos) - 1 AS idx,
                   * EXCLUDE (lineup_id)
            FROM (SELECT * FROM nominees
                  QUALIFY row_number() OVER (PARTITION BY lineup_id, artist_id ORDER BY list_pos) = 1)),
members AS (SELECT row_number() OVER (ORDER BY lineup_id, list_pos) - 1 AS idx, *
            FROM (SELECT * FROM nominees
                  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY lineup_id, list_pos) = 1))"""

_RELEASE_SCHEMA = """{"id": "VARCHAR", "title": "VARCHAR", "date": "VARCHAR", "media": [{"tracks":
               [{"recording": "JSON", "artist-credit": [{"artist": {"id": "VARCHAR"}}]}]}]}"""

PAGES_CTES = f"""
landed AS ({_decode_json_query("release_pages", "releases", _RELEASE_SCHEMA)}),
listed AS (SELECT page_id, owner_id, fetched_at, page_offset + place AS release_pos, item.id AS release_id,
                  item.title AS title, item.date AS release_date, item.media AS media,
                  coalesce(flatten([disc.tracks FOR disc IN item.media]), []) AS all_tracks
           FROM (SELECT page_id, owner_id, fetched_at, page_offset, unnest(items) AS item,
                        generate_subscripts(items, 1) - 1 AS place
                 FROM landed)),
listed_guests AS (SELECT * EXCLUDE (track), unnest(track."artist-credit").artist.id AS credited_id
                  FROM (SELECT page_id, owner_id, release_pos, title, unnest(all_tracks) AS track FROM listed)
                  WHERE len(json_keys(track.recording)) > 0),
current_pages AS (SELECT page_id FROM landed WHERE fault IS NULL
                  QUALIFY row_number() OVER (PARTITION BY owner_id, page_offset
                                             ORDER BY fetched_at DESC, page_id DESC) = 1),
fetched AS (SELECT * FROM listed JOIN current_pages USING (page_id)),
fetched_titles AS (SELECT owner_id AS artist_id, list(title ORDER BY release_pos) AS titles
                   FROM fetched GROUP BY ALL),
fetched_edges AS (SELECT least(owner_id, credited_id) AS a_id, greatest(owner_id, credited_id) AS b_id,
                         count(DISTINCT (owner_id, title)) AS weight
                  FROM listed_guests JOIN current_pages USING (page_id)
                  WHERE title IS NOT NULL AND owner_id <> credited_id GROUP BY ALL)"""

LINEUPS_CTES = f"""{SEARCHES_CTES}, {PAGES_CTES},
lineup_cells AS (SELECT lineup_id, x.idx AS i, y.idx AS j, coalesce(weight, 0) AS value
                 FROM rosters x JOIN rosters y USING (lineup_id)
                 LEFT JOIN fetched_edges ON a_id = least(x.artist_id, y.artist_id)
                                        AND b_id = greatest(x.artist_id, y.artist_id)),
lineup_rows AS (SELECT lineup_id, i AS idx, list(value ORDER BY j) AS colaborations
                FROM lineup_cells GROUP BY ALL),
lineup_nodes AS (SELECT lineup_id, idx, artist_id, name, country, gender, type, city, colaborations,
                        coalesce(titles, []) AS record_list, coalesce(len(titles), 0) AS number_releases
                 FROM rosters JOIN lineup_rows USING (lineup_id, idx)
                 LEFT JOIN fetched_titles USING (artist_id))"""

_NODE_SCHEMA = """{"id": "VARCHAR", "name": "VARCHAR", "country": "VARCHAR", "gender": "VARCHAR", "type": "VARCHAR",
            "city": "VARCHAR", "colaborations": ["BIGINT"], "record_list": ["VARCHAR"],
            "number_releases": "BIGINT"}"""

SAVES_CTES = f"""
saves AS ({_decode_json_query("saved_networks", "artists", _NODE_SCHEMA)}),
saved_nodes AS (SELECT save_id, idx, chart_id, node.id AS artist_id, node.name AS name,
                       node.country AS country, node.gender AS gender, node.type AS type, node.city AS city,
                       node.colaborations AS colaborations, node.record_list AS record_list,
                       node.number_releases AS number_releases
                FROM (SELECT save_id, chart_id, unnest(items) AS node,
                             generate_subscripts(items, 1) - 1 AS idx FROM saves)),
saved_cells AS (SELECT save_id, idx AS i, generate_subscripts(colaborations, 1) - 1 AS j,
                       unnest(colaborations) AS value
                FROM saved_nodes),
ragged_saves AS (SELECT save_id FROM saved_nodes JOIN saves USING (save_id)
                 WHERE len(colaborations) IS DISTINCT FROM len(items)
                 UNION SELECT save_id FROM saved_cells WHERE value IS NULL OR value < 0),
fitting_saves AS (SELECT * FROM saves
                  WHERE len(items) * 0.15 < 2 * pi() AND save_id NOT IN (SELECT save_id FROM ragged_saves)),
latest_saves AS (SELECT save_id FROM saves WHERE fault IS NULL
                 QUALIFY row_number() OVER (PARTITION BY chart_id ORDER BY saved_at DESC, save_id DESC) = 1)"""

MATRICES_CTES = """
matrix AS (SELECT DISTINCT * FROM matrix_rows),
matrix_cells AS (SELECT chart_id, row_idx AS i, generate_subscripts(weights, 1) - 1 AS j,
                        unnest(weights) AS value
                 FROM matrix),
matrices AS (SELECT chart_id, n,
                    CASE WHEN NOT bool_and(row_idx BETWEEN 0 AND n - 1 AND coalesce(len(weights), 0) = n)
                         THEN 'not_square'
                         WHEN NOT bool_and(len([w FOR w IN weights IF w >= 0]) = n) THEN 'bad_weight'
                    END AS fault,
                    sum(list_sum(weights))::BIGINT AS cell_sum
             FROM (SELECT *, count(*) OVER (PARTITION BY chart_id) AS n FROM matrix) GROUP BY chart_id, n),
checked AS (SELECT chart_id, coalesce(n, 0) AS size, coalesce(padding, 0) AS gap,
                   CASE WHEN fault IS NULL THEN cell_sum END AS total,
                   CASE WHEN n IS NULL THEN 'no_rows' WHEN fault IS NOT NULL THEN fault
                        WHEN NOT (n * gap >= 0 AND n * gap < 2 * pi()) THEN 'bad_padding'
                        WHEN cell_sum = 0 THEN 'all_zero' ELSE 'ok' END AS status
            FROM charts LEFT JOIN matrices USING (chart_id))"""

# Needs nodes(chart_id, idx, gap) and cells(chart_id, i, j, value) in which every cell has its mirror.
LAYOUT_CTES = """
strengths AS (SELECT nodes.chart_id, idx, gap, coalesce(sum(value), 0)::BIGINT AS strength
              FROM nodes LEFT JOIN cells ON cells.chart_id = nodes.chart_id AND i = idx GROUP BY ALL),
scales AS (SELECT chart_id, gap, count(*) AS n, sum(strength)::BIGINT AS total,
                  (2 * pi() - count(*) * gap) / nullif(sum(strength), 0) AS unit
           FROM strengths GROUP BY chart_id, gap),
node_arcs AS (SELECT chart_id, idx, strength,
                     (sum(strength) OVER (PARTITION BY chart_id ORDER BY idx) - strength)::BIGINT
                         AS units_before,
                     units_before * unit + idx * gap AS start_angle,
                     start_angle + strength * unit AS end_angle,
                     end_angle > pi() / 2 + 1e-9 AND start_angle < 3 * pi() / 2 - 1e-9 AS lower_half
              FROM strengths JOIN scales USING (chart_id, gap)),
cell_arcs AS (SELECT chart_id, i, j, value,
                     sum(value) OVER (PARTITION BY chart_id ORDER BY i, j >= i, j DESC) * unit + i * gap
                         AS end_angle,
                     end_angle - value * unit AS start_angle
              FROM cells JOIN scales USING (chart_id)),
chords AS (SELECT s.chart_id,
                  row_number() OVER (PARTITION BY s.chart_id
                                     ORDER BY s.value + t.value DESC, least(s.i, s.j), greatest(s.i, s.j))
                      AS chord_rank,
                  s.i AS source_idx, t.i AS target_idx, s.value AS source_value, t.value AS target_value,
                  s.start_angle AS source_start, s.end_angle AS source_end,
                  t.start_angle AS target_start, t.end_angle AS target_end
           FROM cell_arcs s JOIN cell_arcs t ON s.chart_id = t.chart_id AND s.i = t.j AND s.j = t.i
           WHERE s.value > t.value OR (s.value = t.value AND s.value > 0 AND s.i <= s.j))"""

# Like LAYOUT, for nodes that also have a name.
NAMED_LAYOUT_CTES = f"""{LAYOUT_CTES},
named_chords AS (SELECT c.*, s.name AS source_name, t.name AS target_name
                 FROM chords c JOIN nodes s ON s.chart_id = c.chart_id AND s.idx = source_idx
                 JOIN nodes t ON t.chart_id = c.chart_id AND t.idx = target_idx)"""

CHART_LAYOUT_CTES = f"""{MATRICES_CTES},
usable AS (SELECT * FROM checked WHERE status IN ('ok', 'all_zero')),
nodes AS (SELECT chart_id, unnest(range(size)) AS idx, gap FROM usable),
cells AS (SELECT * FROM matrix_cells WHERE chart_id IN (SELECT chart_id FROM usable)),
{LAYOUT_CTES}"""

# Needs SAVES, and drawn(save_id, chart_id) with one save per chart.
SAVE_LAYOUT_CTES = f"""
nodes AS (SELECT *, 0.15::DOUBLE AS gap FROM saved_nodes WHERE save_id IN (SELECT save_id FROM drawn)),
cells AS (SELECT chart_id, i, j, value FROM saved_cells JOIN drawn USING (save_id)),
{NAMED_LAYOUT_CTES}"""

LATEST_SAVE_LAYOUT_CTES = f"""{SAVES_CTES},
drawn AS (SELECT save_id, chart_id FROM fitting_saves JOIN latest_saves USING (save_id)),
{SAVE_LAYOUT_CTES}"""

ANGLE_COLUMNS = "source_start, source_end, target_start, target_end"
