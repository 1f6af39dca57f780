"""DuckDB SQL reference queries for the chart jobs, computed over dense matrices."""

from chordloom.plans.inputs_sql import CHART_LAYOUT_CTES, MATRICES_CTES

# Detail card attributes for the node at zero-based position idx in a charts row.
CARD_COLUMNS = """node_names[idx + 1] AS name, genders[idx + 1] AS gender, cities[idx + 1] AS city,
          countries[idx + 1] AS country, release_counts[idx + 1] AS number_releases"""

CHORD_TABLE = f"WITH {CHART_LAYOUT_CTES} SELECT * FROM chords"

CHART_NODE_CARDS = f"""
WITH {CHART_LAYOUT_CTES}
SELECT chart_id, idx, strength, start_angle, end_angle, lower_half, {CARD_COLUMNS}
FROM node_arcs JOIN charts USING (chart_id)"""

SCAN_MATRIX = f"""
WITH {MATRICES_CTES},
slotted AS (SELECT *, row_number() OVER (PARTITION BY chart_id, i ORDER BY j >= i, j DESC) - 1 AS slot
            FROM matrix_cells JOIN matrices USING (chart_id) WHERE fault IS NULL)
SELECT c.chart_id, c.i, c.j, c.value, m.value AS mirror_value, slot, n
FROM slotted c JOIN matrix_cells m ON m.chart_id = c.chart_id AND m.i = c.j AND m.j = c.i
WHERE c.value > 0"""

CHART_VALIDATION = f"""
WITH {MATRICES_CTES},
mirrored AS (SELECT c.chart_id, bool_and(c.value = m.value) AS even
             FROM matrix_cells c JOIN matrix_cells m ON m.chart_id = c.chart_id AND m.i = c.j AND m.j = c.i
             GROUP BY ALL)
SELECT chart_id, status, size AS n, total, CASE WHEN total IS NOT NULL THEN even END AS is_symmetric,
       CASE WHEN status = 'ok' THEN (2 * pi() - size * gap) / total END AS radians_per_unit
FROM checked LEFT JOIN mirrored USING (chart_id)"""

ZIP_NODE_ATTRIBUTES = f"""
WITH sized AS (SELECT *, [coalesce(size, 0) FOR size IN [len(node_names), len(genders), len(cities),
                                                         len(countries), len(release_counts)]] AS sizes
               FROM charts)
SELECT chart_id, idx, {CARD_COLUMNS}, list_min(sizes) = list_max(sizes) AS aligned
FROM (SELECT *, unnest(range(list_max(sizes))) AS idx FROM sized)"""

CHORD_ANCHORS = f"""
WITH {CHART_LAYOUT_CTES}
SELECT chart_id, source_idx, target_idx, 'linkGrad-' || source_idx || '-' || target_idx AS chord_key,
       (source_start + source_end) / 2 AS source_mid, (target_start + target_end) / 2 AS target_mid,
       350 + 208 * sin(source_mid) AS source_x, 415 - 208 * cos(source_mid) AS source_y,
       350 + 208 * sin(target_mid) AS target_x, 415 - 208 * cos(target_mid) AS target_y
FROM chords"""

INCIDENT_EDGES = f"""
WITH {CHART_LAYOUT_CTES},
asked AS (SELECT chart_id, node_idx, count(DISTINCT request_id) AS requests FROM focus_requests GROUP BY ALL)
SELECT chart_id, node_idx, source_idx, target_idx, source_value AS weight, requests,
       count(*) FILTER (node_idx NOT IN (source_idx, target_idx)) OVER (PARTITION BY chart_id, node_idx)
           AS faded_chords
FROM asked JOIN chords USING (chart_id) QUALIFY node_idx IN (source_idx, target_idx)"""
