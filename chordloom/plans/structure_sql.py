"""DuckDB reference queries for the non-iterative graph structure jobs."""

from chordloom.plans.inputs_sql import EDGES_CTES

CLUSTERING_COEFFICIENTS = f"""
WITH {EDGES_CTES},
closed AS (SELECT artist_id, count(*) AS found
           FROM partners x JOIN partners y USING (artist_id)
           JOIN edges ON a_id = x.partner_id AND b_id = y.partner_id GROUP BY ALL)
SELECT artist_id, degree, coalesce(found, 0) AS triangles,
       coalesce(2 * found / (degree * (degree - 1)), 0) AS clustering
FROM degrees LEFT JOIN closed USING (artist_id)"""

SIMILAR_ARTISTS = f"""
WITH {EDGES_CTES},
busy AS (SELECT * FROM partners JOIN degrees USING (artist_id) WHERE degree >= 5),
compared AS (SELECT x.artist_id AS a_id, y.artist_id AS b_id, count(*) AS shared_partners,
                    count(*) / (max(x.degree) + max(y.degree) - count(*)) AS jaccard
             FROM busy x JOIN busy y USING (partner_id) WHERE x.artist_id < y.artist_id GROUP BY ALL)
SELECT a_id, b_id, shared_partners, jaccard, weight IS NOT NULL AS connected
FROM compared LEFT JOIN edges USING (a_id, b_id) WHERE jaccard >= 0.5"""

NETWORK_BACKBONE = f"""
WITH {EDGES_CTES}
SELECT least(artist_id, partner_id) AS a_id, greatest(artist_id, partner_id) AS b_id, weight,
       min(CASE WHEN degree = 1 THEN 1 ELSE pow(1 - weight / strength, degree - 1) END) AS alpha
FROM partners JOIN degrees USING (artist_id) GROUP BY ALL HAVING alpha < 0.05 - 1e-9"""
