"""DuckDB SQL reference queries for the upsert jobs, written as full rebuilds."""

from chordloom.plans.inputs_sql import EDGES_CTES, PAGES_CTES, SEARCHES_CTES

_LATEST_VERSIONS_CTES = f"""{PAGES_CTES},
versions AS (SELECT owner_id, release_id, release_pos, NULL AS page_id, title, release_date, fetched_at,
                    coalesce(len(flatten([disc.tracks FOR disc IN media])), 0) AS track_count
             FROM releases
             UNION ALL
             SELECT owner_id, release_id, release_pos, page_id, title, release_date, fetched_at,
                    len(all_tracks)
             FROM listed WHERE release_id IS NOT NULL),
winners AS (SELECT *, bool_or(page_id IS NULL) OVER (PARTITION BY owner_id, release_id) AS was_stored
            FROM versions
            QUALIFY row_number() OVER (PARTITION BY owner_id, release_id
                                       ORDER BY fetched_at DESC, page_id DESC NULLS LAST, release_pos) = 1)"""

CATALOG_UPSERT = f"""
WITH {_LATEST_VERSIONS_CTES}
SELECT owner_id, release_id, title, release_date, track_count, fetched_at,
       CASE WHEN NOT was_stored THEN 'inserted' WHEN page_id IS NULL THEN 'kept' ELSE 'replaced' END AS action
FROM winners"""

ARTIST_UPSERT = f"""
WITH {SEARCHES_CTES},
sighted AS (SELECT artist_id, [name, type, gender, country, city] AS seen FROM hits WHERE artist_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY artist_id
                                       ORDER BY fetched_at DESC, search_id DESC, hit_pos) = 1),
filed AS (SELECT artist_id, [artist_name, artist_type, gender, area.name, begin_area.name] AS known
          FROM artists),
merged AS (SELECT *, coalesce(seen, known) AS profile FROM filed FULL JOIN sighted USING (artist_id))
SELECT artist_id, profile[1] AS artist_name, profile[2] AS artist_type, profile[3] AS gender,
       profile[4] AS country, profile[5] AS city,
       CASE WHEN known IS NULL THEN 'inserted' WHEN known IS DISTINCT FROM profile THEN 'updated'
            ELSE 'unchanged' END AS action
FROM merged"""

EDGE_REFRESH = f"""
WITH {EDGES_CTES}, {_LATEST_VERSIONS_CTES},
evidence AS (SELECT owner_id, credited_id, g.title
             FROM guests g JOIN winners USING (owner_id, release_pos) WHERE page_id IS NULL
             UNION
             SELECT g.owner_id, credited_id, g.title
             FROM listed_guests g JOIN winners USING (page_id, release_pos)),
rebuilt AS (SELECT least(owner_id, credited_id) AS a_id, greatest(owner_id, credited_id) AS b_id,
                   count(title) AS weight
            FROM evidence
            WHERE owner_id <> credited_id AND owner_id IN (SELECT artist_id FROM artists)
              AND credited_id IN (SELECT artist_id FROM artists)
            GROUP BY ALL)
SELECT a_id, b_id, coalesce(edges.weight, 0) AS old_weight, coalesce(rebuilt.weight, 0) AS new_weight,
       CASE WHEN old_weight = 0 THEN 'added' WHEN new_weight = 0 THEN 'removed'
            WHEN new_weight > old_weight THEN 'raised' ELSE 'lowered' END AS change
FROM edges FULL JOIN rebuilt USING (a_id, b_id) WHERE old_weight <> new_weight"""

MERGE_ARTISTS = """
WITH RECURSIVE
entries AS (SELECT DISTINCT artist_id AS id FROM (FROM artists UNION ALL FROM imported_artists)),
verdicts AS (SELECT * FROM duplicate_reviews
             WHERE same_artist IS NOT NULL AND a_id IN (FROM entries) AND b_id IN (FROM entries)
             QUALIFY row_number() OVER (PARTITION BY least(a_id, b_id), greatest(a_id, b_id)
                                        ORDER BY reviewed_at DESC, review_id DESC) = 1),
links AS (SELECT unnest([a_id, b_id]) AS one, unnest([b_id, a_id]) AS other FROM verdicts WHERE same_artist),
chains(id, one) AS (SELECT id, id FROM entries UNION SELECT id, other FROM chains JOIN links USING (one)),
redirects AS (SELECT id, min(one) AS group_id FROM chains GROUP BY id),
sizes AS (SELECT group_id, count(*) AS size FROM redirects GROUP BY group_id),
tracks AS (SELECT owner_id, title, unnest(disc.tracks) AS track
           FROM (SELECT owner_id, title, unnest(media) AS disc FROM (FROM releases UNION ALL FROM imported_releases))),
credits AS (SELECT owner_id, title, unnest(track.artist_credit).artist.id AS credited_id
            FROM tracks WHERE cardinality(track.recording) > 0 AND title IS NOT NULL),
edges AS (SELECT least(host.group_id, guest.group_id) AS a_id, greatest(host.group_id, guest.group_id) AS b_id,
                 count(DISTINCT (host.group_id, title)) AS weight
          FROM credits JOIN redirects host ON host.id = owner_id JOIN redirects guest ON guest.id = credited_id
          WHERE host.group_id <> guest.group_id GROUP BY ALL)
SELECT a_id, b_id, a.size AS a_entries, b.size AS b_entries, weight
FROM edges JOIN sizes a ON a.group_id = a_id JOIN sizes b ON b.group_id = b_id"""
