"""DuckDB SQL reference queries for the artist directory jobs."""

from chordloom.plans.inputs_sql import SEARCHES_CTES


def folded(column: str) -> str:
    return rf"trim(regexp_replace(lower(strip_accents({column})), '[\s\pZ\x0B\x85]+', ' ', 'g'))"


def _display_label_expr(field: str) -> str:
    return f"""coalesce((SELECT arg_max(display_value, label_id) FROM display_labels
                         WHERE field_name = '{field}' AND stored_value = p.{field}
                           AND display_value IS NOT NULL), p.{field}) AS {field}"""


# The five profile columns mapped to display labels. The source table must be aliased as p.
DISPLAY_LABEL_COLUMNS = ", ".join(
    _display_label_expr(field)
    for field in ("name", "country", "gender", "type", "city")
)

MATCH_NAMES = """
SELECT query_text,
       row_number() OVER (PARTITION BY query_text ORDER BY artist_name <> query_text, artist_id) - 1
           AS hit_pos,
       artist_id, artist_name
FROM (SELECT DISTINCT query_text FROM search_responses)
JOIN artists ON lower(strip_accents(artist_name)) = lower(strip_accents(query_text))"""

# DuckDB's levenshtein counts bytes, so each pair is first re-encoded with one byte per character.
FUZZY_NAME_MATCHES = f"""
WITH typed AS (SELECT DISTINCT query_text, {folded("query_text")} AS q
               FROM search_responses WHERE query_text IS NOT NULL),
known AS (SELECT artist_id, artist_name, {folded("artist_name")} AS k FROM artists),
pairs AS (SELECT *, list_distinct(string_split(q || k, '')) AS letters
          FROM typed JOIN known ON abs(length(q) - length(k)) <= 2
          WHERE q <> '' AND k <> '' AND levenshtein(q, k) <= 8),
narrowed AS (SELECT *, array_to_string(letters, '') AS wide,
                    array_to_string([chr(code::INT) FOR code IN range(1, len(letters) + 1)], '') AS narrow
             FROM pairs),
measured AS (SELECT *, levenshtein(translate(q, wide, narrow), translate(k, wide, narrow)) AS distance
             FROM narrowed),
nearest AS (SELECT query_text, artist_id, artist_name, distance,
                   count(*) OVER (PARTITION BY query_text, distance) AS tied
            FROM measured WHERE distance <= 2
            QUALIFY row_number() OVER (PARTITION BY query_text ORDER BY distance, artist_id) = 1)
SELECT query_text, artist_id, artist_name, distance, coalesce(tied, 0) AS tied_candidates
FROM typed LEFT JOIN nearest USING (query_text)"""

DISPLAY_PROFILES = f"""
SELECT artist_id, {DISPLAY_LABEL_COLUMNS}
FROM (SELECT artist_id, artist_name AS name, area.name AS country, begin_area.name AS city,
             CASE WHEN artist_type = 'Person' THEN gender ELSE 'NA' END AS gender,
             CASE WHEN artist_type = 'Person' THEN 'author' ELSE artist_type END AS type
      FROM artists) p"""

PROFILE_HISTORY = f"""
WITH {SEARCHES_CTES},
moments AS (SELECT *, [name, type, gender, country, city] AS profile FROM hits WHERE artist_id IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY artist_id, fetched_at
                                       ORDER BY search_id DESC, hit_pos) = 1),
starts AS (SELECT * FROM moments
           QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY artist_id ORDER BY fetched_at))
SELECT artist_id, row_number() OVER by_time AS version, name, type, gender, country, city,
       fetched_at AS valid_from, lead(fetched_at) OVER by_time AS valid_to
FROM starts WINDOW by_time AS (PARTITION BY artist_id ORDER BY fetched_at)"""
