"""DuckDB reference queries for the catalog jobs."""

from chordloom.plans.directory_sql import folded
from chordloom.plans.inputs_sql import CREDITS_CTES, EDGES_CTES

FLATTEN_CREDITS = f"""
WITH {CREDITS_CTES}
SELECT owner_id, release_pos, medium_pos, track_pos, credit_pos, title, credited_id, has_recording
FROM credits"""

CREDIT_FUNNEL = f"""
WITH {EDGES_CTES}
SELECT artist_id,
       (SELECT count(*) FROM credits WHERE owner_id = artist_id) AS credits,
       (SELECT count(*) FROM credits WHERE owner_id = artist_id AND has_recording) AS with_recording,
       (SELECT count(*) FROM guests WHERE owner_id = artist_id) AS of_others,
       (SELECT count(*) FROM mentions WHERE owner_id = artist_id) AS in_roster,
       (SELECT count(title) FROM mentions WHERE owner_id = artist_id) AS with_title,
       coalesce((SELECT sum(weight) FROM arcs WHERE src_id = artist_id), 0)::BIGINT AS evidence
FROM artists"""

RECORD_LISTS = f"""
WITH {CREDITS_CTES},
lists AS (SELECT owner_id AS artist_id, list(title ORDER BY release_pos) AS titles,
                 count(DISTINCT title) AS different
          FROM stored GROUP BY ALL)
SELECT artist_id, coalesce(titles, []) AS record_list, coalesce(len(titles), 0) AS number_releases,
       coalesce(different, 0) AS distinct_titles
FROM artists LEFT JOIN lists USING (artist_id)"""

CAP_CATALOG = f"""
WITH {CREDITS_CTES}
SELECT owner_id, row_number() OVER (PARTITION BY owner_id ORDER BY release_pos) - 1 AS page_pos,
       release_pos, release_id, title, count(*) OVER (PARTITION BY owner_id) AS catalog_size
FROM stored QUALIFY page_pos < 100"""

TITLE_VARIANTS = f"""
WITH {CREDITS_CTES},
spelled AS (SELECT owner_id, title AS spelling, count(*) AS uses, min(release_pos) AS first_pos
            FROM stored WHERE title IS NOT NULL GROUP BY ALL)
SELECT owner_id, first(spelling ORDER BY uses DESC, spelling) AS title, count(*) AS spellings,
       sum(uses)::BIGINT AS release_count, min(first_pos) AS first_release_pos
FROM spelled GROUP BY owner_id, {folded("spelling")} HAVING count(*) > 1"""

NEAR_DUPLICATE_RELEASES = f"""
WITH {CREDITS_CTES},
songs AS (SELECT *, count(*) OVER (PARTITION BY release_id) AS size
          FROM (SELECT DISTINCT release_id, track.recording['id'] AS song FROM tracks WHERE song IS NOT NULL))
SELECT a.release_id AS a_release_id, b.release_id AS b_release_id, count(*) AS shared_songs,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM songs a JOIN songs b ON a.song = b.song AND a.release_id < b.release_id
GROUP BY a.release_id, b.release_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""

FREQUENT_CREDITS = f"""
WITH {CREDITS_CTES}
SELECT credited_id, count(*) AS estimated_credits, (SELECT count(*) FROM guests) AS total_credits
FROM guests GROUP BY credited_id HAVING 1000 * count(*) >= (SELECT count(*) FROM guests)"""

# Exact values of the counts that approx_guest_reach estimates.
EXACT_GUEST_REACH = f"""
WITH {CREDITS_CTES},
scopes AS (SELECT artist_id AS owner_id, 'country' AS scope, coalesce(area.name, 'NA') AS country FROM artists
           UNION ALL SELECT artist_id, 'all', 'ALL' FROM artists)
SELECT scope, country, count(DISTINCT (owner_id, release_pos)) AS release_count,
       count(DISTINCT credited_id) AS guests, count(DISTINCT stored.title) AS titles
FROM stored JOIN scopes USING (owner_id) LEFT JOIN guests USING (owner_id, release_pos)
GROUP BY scope, country"""
