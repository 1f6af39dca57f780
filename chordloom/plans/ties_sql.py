"""DuckDB SQL reference queries for the collaboration edge jobs."""

from chordloom.plans.inputs_sql import CREDITS_CTES, EDGES_CTES

COLLABORATION_EDGES = f"""
WITH {EDGES_CTES}
SELECT a_id, b_id, a.artist_name AS a_name, b.artist_name AS b_name, weight
FROM edges JOIN artists a ON a.artist_id = a_id JOIN artists b ON b.artist_id = b_id"""

FIRST_PAGE_EDGES = f"""
WITH {EDGES_CTES},
places AS (SELECT owner_id, release_pos, row_number() OVER (PARTITION BY owner_id ORDER BY release_pos) AS place
           FROM stored)
SELECT a_id, b_id, count(DISTINCT (owner_id, title)) FILTER (place <= 100) AS first_page_weight,
       count(DISTINCT (owner_id, title)) AS full_weight, full_weight - first_page_weight AS lost_weight
FROM mentions JOIN places USING (owner_id, release_pos) WHERE title IS NOT NULL GROUP BY a_id, b_id"""

SUPPLIER_COLLABORATION_EDGES = """
WITH evidence AS (SELECT DISTINCT l_orderkey, host.l_suppkey AS src, guest.l_suppkey AS dst
                  FROM lineitem host JOIN lineitem guest USING (l_orderkey)
                  WHERE host.l_linenumber IN (1, 2) AND host.l_suppkey <> guest.l_suppkey)
SELECT a.s_suppkey AS a_id, b.s_suppkey AS b_id, a.s_name AS a_name, b.s_name AS b_name, count(*) AS weight
FROM evidence JOIN supplier a ON a.s_suppkey = least(src, dst)
JOIN supplier b ON b.s_suppkey = greatest(src, dst)
GROUP BY ALL"""

EVIDENCE_MENTIONS = f"""
WITH {EDGES_CTES}
SELECT src_id, dst_id, title, count(*) AS mentions, count(DISTINCT release_pos) AS release_count
FROM mentions WHERE title IS NOT NULL GROUP BY ALL"""

DIRECTED_WEIGHTS = f"""
WITH {EDGES_CTES}
SELECT x.src_id, x.dst_id, x.weight, coalesce(y.weight, 0) AS reverse_weight, y.weight IS NOT NULL AS mutual,
       x.weight / sum(x.weight) OVER (PARTITION BY x.src_id) AS share
FROM arcs x LEFT JOIN arcs y ON y.src_id = x.dst_id AND y.dst_id = x.src_id"""

WEIGHTS_BY_EVIDENCE = f"""
WITH {EDGES_CTES}
SELECT a_id, b_id, count(DISTINCT (src_id, title)) FILTER (title IS NOT NULL) AS by_title,
       count(DISTINCT (src_id, release_id)) AS by_release,
       count(DISTINCT (src_id, song_id)) FILTER (song_id IS NOT NULL) AS by_song, count(*) AS by_mention
FROM mentions GROUP BY ALL"""

SHARED_TRACK_EDGES = f"""
WITH {CREDITS_CTES},
known AS (SELECT * FROM credits WHERE song_id IS NOT NULL AND credited_id IN (SELECT artist_id FROM artists))
SELECT a.credited_id AS a_id, b.credited_id AS b_id, count(DISTINCT a.song_id) AS songs,
       count(DISTINCT a.release_id) AS release_count
FROM known a JOIN known b USING (owner_id, release_pos, medium_pos, track_pos)
WHERE a.credited_id < b.credited_id GROUP BY ALL"""

TOP_PAIRS = f"""
WITH directed AS ({DIRECTED_WEIGHTS})
SELECT row_number() OVER (ORDER BY weight + reverse_weight DESC, least(src_id, dst_id),
                                   greatest(src_id, dst_id)) AS pair_rank,
       src_id AS source_id, dst_id AS target_id, s.artist_name AS source_name, t.artist_name AS target_name,
       weight AS source_value, reverse_weight AS target_value, (weight + reverse_weight) / 2 AS mean_value
FROM directed JOIN artists s ON s.artist_id = src_id JOIN artists t ON t.artist_id = dst_id
WHERE weight > reverse_weight OR (weight = reverse_weight AND src_id < dst_id)
QUALIFY pair_rank <= 100"""

TOP_COLLABORATORS = f"""
WITH {EDGES_CTES}
SELECT p.artist_id, row_number() OVER (PARTITION BY p.artist_id ORDER BY weight DESC, partner_id) AS partner_rank,
       partner_id, artist_name AS partner_name, weight,
       weight / sum(weight) OVER (PARTITION BY p.artist_id) AS share
FROM partners p JOIN artists ON artists.artist_id = partner_id QUALIFY partner_rank <= 5"""

CRAWL_FRONTIER = f"""
WITH {CREDITS_CTES},
outside AS (SELECT owner_id, credited_id, count(DISTINCT title) AS titles FROM guests
            WHERE title IS NOT NULL AND owner_id IN (SELECT artist_id FROM artists)
              AND credited_id NOT IN (SELECT artist_id FROM artists)
            GROUP BY ALL)
SELECT credited_id, sum(titles)::BIGINT AS weight, count(*) AS hosts,
       first(owner_id ORDER BY titles DESC, owner_id) AS top_host_id,
       row_number() OVER (ORDER BY sum(titles) DESC, count(*) DESC, credited_id) AS fetch_rank
FROM outside GROUP BY credited_id"""

GENDER_MIXING = f"""
WITH {EDGES_CTES},
classes AS (SELECT artist_id,
                   CASE WHEN artist_type = 'Person' THEN coalesce(gender, 'unknown') ELSE 'NA' END AS kind
            FROM artists),
flows AS (SELECT h.kind AS host_gender, g.kind AS guest_gender, count(*) AS pairs,
                 sum(weight)::BIGINT AS weight
          FROM arcs JOIN classes h ON h.artist_id = src_id JOIN classes g ON g.artist_id = dst_id
          GROUP BY h.kind, g.kind)
SELECT *, sum(weight) OVER (PARTITION BY host_gender) * sum(weight) OVER (PARTITION BY guest_gender)
              / sum(weight) OVER () AS expected_weight,
       weight / expected_weight AS lift
FROM flows"""

COLLABORATION_BY_YEAR = f"""
WITH {EDGES_CTES},
dated AS (SELECT a_id, b_id, src_id, title, min(left(release_date, 4))::BIGINT AS release_year FROM mentions
          WHERE title IS NOT NULL AND regexp_matches(release_date, '^[0-9][0-9][0-9][0-9]') GROUP BY ALL),
pair_debuts AS (SELECT min(release_year) AS debut FROM dated GROUP BY a_id, b_id),
artist_debuts AS (SELECT min(release_year) AS debut
                  FROM (SELECT unnest([a_id, b_id]) AS id, release_year FROM dated) GROUP BY id),
years AS (SELECT release_year, count(*) AS added_weight, count(DISTINCT (a_id, b_id)) AS active_pairs
          FROM dated GROUP BY ALL)
SELECT *, (SELECT count(*) FROM pair_debuts WHERE debut = release_year) AS new_pairs,
       (SELECT count(*) FROM artist_debuts WHERE debut = release_year) AS new_artists,
       (sum(added_weight) OVER (ORDER BY release_year))::BIGINT AS total_weight
FROM years"""

NETWORK_SUMMARY = f"""
WITH {EDGES_CTES},
ends AS (SELECT artist_id, degree, area.name AS country FROM degrees JOIN artists USING (artist_id)),
mixing AS (SELECT x.degree AS here, y.degree AS there, x.country = y.country AS same
           FROM partners p JOIN ends x ON x.artist_id = p.artist_id JOIN ends y ON y.artist_id = partner_id)
SELECT count(*) AS nodes, count(*) FILTER (degree = 0) AS isolated, (SELECT count(*) FROM edges) AS edges,
       (SELECT coalesce(sum(weight), 0)::BIGINT FROM edges) AS total_weight,
       coalesce(max(degree), 0) AS max_degree,
       sum(degree) / nullif(count(*) * (count(*) - 1), 0) AS density,
       (SELECT avg(ways - 1) FROM (SELECT count(*) AS ways FROM arcs GROUP BY a_id, b_id)) AS reciprocity,
       (SELECT avg(same::INT) FROM mixing) AS same_country_share,
       (SELECT CASE WHEN min(here) < max(here) THEN corr(here, there) END FROM mixing) AS degree_assortativity
FROM degrees"""

# The sorted values whose percentiles approx_weight_quantiles estimates.
SORTED_MEASURES = f"""
WITH {EDGES_CTES},
measures AS (SELECT 'weight' AS measure, weight AS value FROM edges
             UNION ALL SELECT 'degree', degree FROM degrees UNION ALL SELECT 'strength', strength FROM degrees)
SELECT measure, list(value ORDER BY value) AS ascending FROM measures GROUP BY ALL"""
