"""DuckDB reference queries for the saved-document jobs."""

from chordloom.plans.inputs_sql import (
    ANGLE_COLUMNS,
    LATEST_SAVE_LAYOUT_CTES,
    SAVES_CTES,
)

SCAN_NETWORK = f"WITH {SAVES_CTES} SELECT * FROM saved_nodes"

SAVED_NETWORK_CHORDS = f"""
WITH {LATEST_SAVE_LAYOUT_CTES}
SELECT chart_id, chord_rank, source_idx, target_idx, source_name, target_name, source_value AS weight, {ANGLE_COLUMNS}
FROM named_chords"""

SAVED_NETWORK_AUDIT = f"""
WITH {SAVES_CTES},
uneven AS (SELECT c.save_id
           FROM saved_cells c JOIN saved_cells m ON m.save_id = c.save_id AND m.i = c.j AND m.j = c.i
           WHERE c.value <> m.value),
looped AS (SELECT save_id FROM saved_cells WHERE i = j AND value <> 0),
miscounted AS (SELECT save_id FROM saved_nodes
               WHERE number_releases IS DISTINCT FROM coalesce(len(record_list), 0)),
ambiguous AS (SELECT save_id FROM saved_nodes GROUP BY ALL HAVING count(DISTINCT artist_id) < count(*)),
verdicts AS (SELECT save_id, len(items) AS node_count, save_id NOT IN (FROM ragged_saves) AS square,
                    save_id NOT IN (FROM uneven) AS even, save_id NOT IN (FROM looped) AS hollow,
                    save_id NOT IN (FROM miscounted) AS counts_match,
                    save_id NOT IN (FROM ambiguous) AS ids_unique
             FROM saves WHERE fault IS NULL)
SELECT save_id, chart_id, fault IS NULL AS readable, node_count, square,
       CASE WHEN square THEN even END AS is_symmetric, CASE WHEN square THEN hollow END AS zero_diagonal,
       counts_match, ids_unique
FROM saves LEFT JOIN verdicts USING (save_id)"""

SAVED_NETWORK_CHANGES = f"""
WITH {SAVES_CTES},
steps AS (SELECT save_id, chart_id,
                 lag(save_id) OVER (PARTITION BY chart_id ORDER BY saved_at, save_id) AS previous_save_id
          FROM saves WHERE fault IS NULL QUALIFY previous_save_id IS NOT NULL),
firsts AS (SELECT * FROM saved_nodes WHERE artist_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY save_id, artist_id ORDER BY idx) = 1),
by_id AS (SELECT save_id AS side, s.artist_id AS src_id, d.artist_id AS dst_id,
                 s.colaborations[d.idx + 1] AS weight
          FROM firsts s JOIN firsts d USING (save_id)),
earlier AS (SELECT * FROM steps JOIN by_id ON side = previous_save_id),
later AS (SELECT * FROM steps JOIN by_id ON side = save_id)
SELECT save_id, src_id, dst_id, chart_id, previous_save_id, coalesce(earlier.weight, 0) AS old_weight,
       coalesce(later.weight, 0) AS new_weight
FROM earlier FULL JOIN later USING (save_id, src_id, dst_id, chart_id, previous_save_id)
WHERE old_weight <> new_weight"""

CHART_DRIFT = f"""
WITH {SAVES_CTES},
copied AS (SELECT DISTINCT chart_id, row_idx AS idx, weights FROM matrix_rows)
SELECT chart_id, idx, save_id, name IS DISTINCT FROM node_names[idx + 1] AS name_differs,
       number_releases IS DISTINCT FROM release_counts[idx + 1] AS count_differs,
       coalesce(colaborations, []) IS DISTINCT FROM coalesce(weights, []) AS weights_differ
FROM saved_nodes JOIN latest_saves USING (save_id) JOIN charts USING (chart_id)
LEFT JOIN copied USING (chart_id, idx)
WHERE name_differs OR count_differs OR weights_differ"""
