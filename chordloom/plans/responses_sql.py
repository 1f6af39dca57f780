"""DuckDB reference queries for the response jobs."""

from chordloom.plans.inputs_sql import PAGES_CTES, SEARCHES_CTES

SCAN_SEARCH_HITS = f"WITH {SEARCHES_CTES} SELECT * EXCLUDE (fetched_at) FROM hits"

SCAN_RELEASE_PAGES = f"""
WITH {PAGES_CTES}
SELECT page_id, release_pos, owner_id, release_id, title, release_date,
       coalesce(len(media), 0) AS media_count, len(all_tracks) AS track_count,
       len(flatten([track."artist-credit" FOR track IN all_tracks])) AS credit_count
FROM listed"""

RESOLVE_ROSTERS = f"WITH {SEARCHES_CTES} SELECT * FROM rosters"

RESPONSE_QUARANTINE = f"""
WITH {SEARCHES_CTES}, {PAGES_CTES},
judged AS (
    SELECT 'search' AS feed, s.search_id AS response_id, s.fetched_at,
           CASE WHEN fault IS NOT NULL THEN fault WHEN len(items) = 0 THEN 'no_hits'
                WHEN artist_id IS NULL THEN 'no_id'
                WHEN name IS NULL OR type IS NULL OR country IS NULL OR city IS NULL
                     OR (type = 'Person' AND gender IS NULL) THEN 'missing_field' END AS reason
    FROM searches s LEFT JOIN hits h ON h.search_id = s.search_id AND hit_pos = 0
    UNION ALL
    SELECT 'page', page_id, fetched_at,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN page_id IN (SELECT page_id FROM listed WHERE title IS NULL OR media IS NULL)
                THEN 'missing_field' END
    FROM landed)
SELECT * FROM judged WHERE reason IS NOT NULL"""

MISSING_PAGES = f"""
WITH {SEARCHES_CTES}, {PAGES_CTES},
sizes AS (SELECT owner_id, json_extract_string(doc, '$."release-count"')::BIGINT AS expected_releases
          FROM landed WHERE fault IS NULL
          QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY fetched_at DESC, page_id DESC) = 1),
expected AS (SELECT artist_id AS owner_id, expected_releases,
                    unnest(range(0, greatest(coalesce(expected_releases, 1), 1), 100)) AS page_offset
             FROM members LEFT JOIN sizes ON sizes.owner_id = artist_id)
SELECT owner_id, page_offset, expected_releases, count(page_id) AS failed_attempts,
       max(fetched_at) AS last_attempt_at
FROM expected LEFT JOIN landed USING (owner_id, page_offset)
GROUP BY ALL HAVING count(page_id) = count(fault)"""

UNION_FETCHES = f"""
WITH {PAGES_CTES},
batches AS (SELECT page_id, row_number() OVER (PARTITION BY owner_id ORDER BY fetched_at, page_id) AS batch_pos
            FROM landed WHERE fault IS NULL),
log AS (SELECT DISTINCT owner_id, 0 AS batch_pos, NULL AS page_id, release_pos, release_id, title FROM releases
        UNION ALL
        SELECT owner_id, batch_pos, page_id, release_pos, release_id, title
        FROM listed JOIN batches USING (page_id))
SELECT owner_id, row_number() OVER (PARTITION BY owner_id ORDER BY batch_pos, release_pos) - 1 AS seq,
       batch_pos, page_id, release_id, title
FROM log"""
