"""DuckDB reference queries for the final tables of the streaming jobs, run as one batch over all input."""

from chordloom.plans.charts_sql import CARD_COLUMNS
from chordloom.plans.inputs_sql import (
    EDGES_CTES,
    PAGES_CTES,
    SAVE_LAYOUT_CTES,
    SAVES_CTES,
    SEARCHES_CTES,
)

STREAM_CATALOG_INGEST = f"""
WITH {PAGES_CTES}
SELECT owner_id, release_pos, release_id, title, len(all_tracks) AS track_count, page_id, fetched_at
FROM fetched"""

STREAM_BEST_HITS = f"""
WITH {SEARCHES_CTES},
slots AS (SELECT lineup_id, list_pos, count(*) AS attempts, count(fault) AS failures FROM searches GROUP BY ALL)
SELECT lineup_id, list_pos,
       CASE WHEN attempts = failures THEN 'failed' WHEN artist_id IS NULL THEN 'unresolved'
            ELSE 'resolved' END AS status,
       deciding.search_id, artist_id, name, attempts, failures
FROM slots LEFT JOIN deciding USING (lineup_id, list_pos) LEFT JOIN resolved USING (lineup_id, list_pos)"""

STREAM_FETCH_HEALTH = f"""
WITH {SEARCHES_CTES}, {PAGES_CTES}
SELECT feed, date_trunc('hour', fetched_at) AS hour_start, count(*) AS responses, count(fault) AS unreadable,
       count(*) FILTER (results = 0) AS empty_answers, coalesce(sum(results), 0)::BIGINT AS result_count
FROM (SELECT 'search' AS feed, fetched_at, fault, len(items) AS results FROM searches
      UNION ALL SELECT 'page', fetched_at, fault, len(items) FROM landed)
GROUP BY ALL"""

STREAM_SEARCH_FOLLOWUP = f"""
WITH {SEARCHES_CTES}, {PAGES_CTES},
first_pages AS (SELECT page_id, owner_id, fetched_at AS page_fetched_at FROM landed
                WHERE fault IS NULL AND page_offset = 0)
SELECT search_id, artist_id, fetched_at AS searched_at, page_id, page_fetched_at
FROM hits LEFT JOIN first_pages
  ON owner_id = artist_id AND page_fetched_at BETWEEN fetched_at AND fetched_at + INTERVAL 1 HOUR
WHERE hit_pos = 0 AND artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY page_fetched_at, page_id) = 1"""

STREAM_COLLABORATION_EDGES = f"""
WITH {EDGES_CTES}
SELECT a_id, b_id, count(*) AS weight, min(seen) AS first_seen_at, max(seen) AS last_grown_at
FROM (SELECT a_id, b_id, src_id, title, min(fetched_at) AS seen FROM mentions
      WHERE title IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""

STREAM_TRENDING_GUESTS = f"""
WITH {EDGES_CTES},
counts AS (SELECT (fetched_at::DATE - back::INT)::TIMESTAMP AS window_start, dst_id AS guest_id,
                  count(DISTINCT src_id) AS hosts
           FROM (SELECT src_id, dst_id, fetched_at, unnest(range(7)) AS back FROM mentions) GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY hosts DESC, guest_id) AS guest_rank,
       guest_id, hosts
FROM counts QUALIFY guest_rank <= 10"""

STREAM_CHART_REFRESH = f"""
WITH {SAVES_CTES},
drawn AS (SELECT save_id, chart_id FROM fitting_saves
          WHERE save_id IN (SELECT save_id FROM saved_cells WHERE value > 0)
          QUALIFY row_number() OVER (PARTITION BY chart_id ORDER BY saved_at DESC, save_id DESC) = 1),
{SAVE_LAYOUT_CTES}
SELECT chart_id, idx, save_id, name, strength, start_angle, end_angle
FROM node_arcs JOIN nodes USING (chart_id, idx)"""

STREAM_FOCUS_ANSWERS = f"""
WITH asked AS (SELECT *, charts.chart_id IS NOT NULL AS charted,
                      CASE WHEN node_idx BETWEEN 0 AND len(node_names) - 1 THEN node_idx END AS idx
               FROM (SELECT DISTINCT * FROM focus_requests) LEFT JOIN charts USING (chart_id))
SELECT request_id, chart_id, node_idx, asked_at,
       CASE WHEN NOT charted THEN 'unknown_chart' WHEN idx IS NULL THEN 'unknown_node' ELSE 'ok' END AS status,
       {CARD_COLUMNS}
FROM asked"""
