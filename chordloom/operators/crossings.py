"""Count chord crossings and reorder nodes to reduce them.

An *order* assigns each ``chart_id, idx`` a position (``place``) on the circle. *Links* are the
node pairs ``i < j`` of a chart that are connected by a chord.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    call_function,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    max_by,
    sequence,
    stack,
    struct,
    when,
)

from chordloom.operators.joins import join_endpoints, skew_join, union_all
from chordloom.operators.layout import Diagrams
from chordloom.operators.ordering import get_block_id, with_running_total
from chordloom.sources.scratch import materialize, materialize_with_count

# Maximum segment size: the number of consecutive nodes of a chart that one task reorders.
NODES_PER_TASK = 1024

# Across this many boundary offsets, every pair of adjacent nodes shares a segment at least once.
_NUM_PASSES = 3

_NODE_KEY_COLUMNS = ["chart_id", "idx"]
_SEGMENT_KEY_COLUMNS = ["chart_id", "stretch"]

# Pickle the UDFs by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _join_link_positions(
    order: DataFrame, links: DataFrame, *position_cols: str
) -> DataFrame:
    return join_endpoints(
        links,
        order.select(*_NODE_KEY_COLUMNS, *position_cols),
        "idx",
        {"i": "i", "j": "j"},
        ["chart_id"],
    )


def count_crossings(
    order: DataFrame, links: DataFrame, **position_cols: str
) -> DataFrame:
    """Count the crossings in each chart that has links, once per position column.

    ``position_cols`` maps output column names to position columns of ``order``.

    Chord pairs are never enumerated. Chords (a, b) and (c, d) cross if a < c < b < d. Recursively
    bisecting the circle separates a from c at exactly one level. At that level, a sweep over the
    positions keeps a running count of the open chords that start in the upper half, and queries it
    at the endpoint b of every chord that starts in the lower half.
    """
    span_structs = [
        struct(
            lit(name).alias("placement"),
            least(f"i_{column}", f"j_{column}").alias("low"),
            greatest(f"i_{column}", f"j_{column}").alias("high"),
        )
        for name, column in position_cols.items()
    ]
    spans = _join_link_positions(order, links, *position_cols.values()).select(
        "chart_id", inline(array(*span_structs))
    )
    low = col("low")
    high = col("high")
    level = col("level")
    upper = bit_get(low, level).cast("int")
    zero = lit(0)
    count_cols = ["opens", "closes", "reads"]
    sweep_keys = ["chart_id", "placement", "level", "part"]
    events = (
        spans.withColumn("level", explode(sequence(zero, length(F.bin(high)) - 1)))
        .withColumn("part", call_function("shiftright", low, level + 1))
        .select(
            *sweep_keys,
            stack(lit(2), low, upper, zero, zero, high, zero, upper, 1 - upper).alias(
                "at", *count_cols
            ),
        )
        .groupBy(*sweep_keys, "at")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
    open_counts = with_running_total(
        events,
        "open",
        col("opens") - col("closes"),
        sweep_keys,
        ["at"],
        get_block_id("at"),
    )
    crossings = col("reads") * (col("open") - col("closes"))
    return open_counts.groupBy("chart_id").agg(
        *[
            F.sum(when(col("placement") == name, crossings)).alias(name)
            for name in position_cols
        ]
    )


def _swap_gain(
    left_partners: np.ndarray, right_partners: np.ndarray, right_position: int, n: int
) -> int:
    """Return the net crossings removed by swapping two adjacent nodes, given their partners' positions.

    Only pairs with one chord from each node are affected, and each flips between crossing and not crossing.
    """
    left_offsets = (left_partners - right_position) % n
    right_offsets = np.sort((right_partners - right_position) % n)
    left_offsets = left_offsets[left_offsets != 0]
    right_offsets = right_offsets[right_offsets != n - 1]
    rank_sums = right_offsets.searchsorted(
        left_offsets, "left"
    ) + right_offsets.searchsorted(left_offsets, "right")
    return len(left_offsets) * len(right_offsets) - int(rank_sums.sum())


def _reduce_segment_crossings(rows: pa.Table) -> pa.Table:
    """Greedily apply the best adjacent swap within one segment until no swap reduces crossings.

    A swap changes the gain of a disjoint pair only through chords between the two pairs, so those
    gains are updated incrementally and only the two neighbouring gains are recomputed.
    """
    rows = rows.sort_by("turned_place")
    n = rows["n"][0].as_py()
    size = len(rows)
    idx = rows["idx"].to_numpy()
    partner_lists = rows["partners"].combine_chunks()
    partner_ids, partner_positions = (
        field.to_numpy() for field in partner_lists.flatten().flatten()
    )
    degrees = partner_lists.value_lengths().fill_null(0).to_numpy()
    partners = np.split(partner_ids, np.cumsum(degrees)[:-1])
    positions = np.zeros(n, np.int64)
    local_idx = np.full(n, size)
    positions[partner_ids], positions[idx], local_idx[idx] = (
        partner_positions,
        rows["place"].to_numpy(),
        np.arange(size),
    )
    adjacency = np.zeros((size, size + 1), np.int8)
    adjacency[np.repeat(np.arange(size), degrees), local_idx[partner_ids]] = 1

    # Gap g lies between nodes left[g] and right[g]. Only a segment covering the whole circle wraps around.
    left = np.arange(size if size == n else size - 1)
    right = (left + 1) % size

    def compute_gain(gap: int) -> int:
        return _swap_gain(
            positions[partners[left[gap]]],
            positions[partners[right[gap]]],
            positions[idx[right[gap]]],
            n,
        )

    gains = np.array([compute_gain(gap) for gap in range(len(left))], np.int64)
    total_gain = 0
    while len(gains) and (gain := int(gains[gap := gains.argmax()])) > 0:
        first = left[gap]
        second = right[gap]
        prev_gap = (gap - 1) % size
        next_gap = (gap + 1) % size
        gains -= 2 * (
            adjacency[first][left] * adjacency[second][right]
            - adjacency[second][left] * adjacency[first][right]
        )
        positions[idx[first]], positions[idx[second]] = (
            positions[idx[second]],
            positions[idx[first]],
        )
        left[gap], right[gap], gains[gap], total_gain = (
            second,
            first,
            -gain,
            total_gain + gain,
        )
        for adjacent_gap, side, node in (
            (prev_gap, right, second),
            (next_gap, left, first),
        ):
            if adjacent_gap < len(gains):
                side[adjacent_gap] = node
                gains[adjacent_gap] = compute_gain(adjacent_gap)
    result = rows.select(["chart_id", "idx", "n", "place", "quiet_passes", "stretch"])
    return result.append_column("proposed", pa.array(positions[idx])).append_column(
        "saved", pa.repeat(total_gain, size)
    )


def _propose_segment_orders(
    order: DataFrame, links: DataFrame, nodes_per_task: int, offset: int
) -> DataFrame:
    """Split each circle into segments, shifted back by ``offset`` positions, and optimize each independently."""
    directions = [
        struct(
            col(a).alias("idx"),
            struct(col(b).alias("idx"), col(f"{b}_place").alias("place")).alias("to"),
        )
        for a, b in ("ij", "ji")
    ]
    directed_links = _join_link_positions(order, links, "place").select(
        "chart_id", inline(array(*directions))
    )
    # collect_list is safe here: a node's partners are bounded by its matrix row, which was ingested as one value.
    partners = directed_links.groupBy(*_NODE_KEY_COLUMNS).agg(
        collect_list("to").alias("partners")
    )
    rotated_position = (col("place") + offset) % col("n")
    nodes = order.join(partners, _NODE_KEY_COLUMNS, "left").withColumns(
        {
            "turned_place": rotated_position,
            "stretch": floor(rotated_position / nodes_per_task),
        }
    )
    # The rows are small but expensive to process, so set an explicit partition count to prevent AQE coalescing.
    num_partitions = int(order.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [
        "chart_id",
        "idx",
        "n",
        "place",
        "quiet_passes",
        "stretch",
        "proposed",
        "saved",
    ]
    schema = ", ".join(f"{name} bigint" for name in columns)
    return (
        nodes.repartition(num_partitions, *_SEGMENT_KEY_COLUMNS)
        .groupBy(*_SEGMENT_KEY_COLUMNS)
        .applyInArrow(_reduce_segment_crossings, schema)
    )


def _with_convergence_status(proposals: DataFrame) -> DataFrame:
    """Add each chart's ``best`` segment and ``settled`` convergence flag, and update ``quiet_passes``.

    A chart has converged once no adjacent swap can improve it: either it fits in a single segment,
    or three consecutive passes made no improvement.
    """
    passes_without_gain = when(
        F.max("saved") == 0, F.max("quiet_passes") + 1
    ).otherwise(0)
    status = proposals.groupBy("chart_id").agg(
        max_by("stretch", struct("saved", "stretch")).alias("best"),
        passes_without_gain.alias("quiet_passes"),
        ((F.max("stretch") == 0) | (passes_without_gain == _NUM_PASSES)).alias(
            "settled"
        ),
    )
    return skew_join(proposals.drop("quiet_passes"), status, ["chart_id"])


def _apply_proposals(proposals: DataFrame, links: DataFrame) -> DataFrame:
    """Return the node order after applying one pass's proposals.

    Segments can cancel out each other's gains. A chart accepts all proposals if a recount shows fewer
    crossings. Otherwise it accepts only the best one, whose gain is guaranteed when applied alone.
    """
    crossing_counts = count_crossings(
        proposals.filter(col("quiet_passes") == 0),
        links,
        before="place",
        after="proposed",
    )
    is_accepted = (col("after") < col("before")) | (col("stretch") == col("best"))
    return skew_join(proposals, crossing_counts, ["chart_id"], "left").select(
        *_NODE_KEY_COLUMNS,
        "n",
        when(is_accepted, col("proposed")).otherwise(col("place")).alias("place"),
        "quiet_passes",
    )


def minimize_crossings(
    order: DataFrame, links: DataFrame, nodes_per_task: int = NODES_PER_TASK
) -> DataFrame:
    """Reorder nodes until no adjacent swap reduces crossings. ``order`` must include the chart's ``n``.

    Each circle is processed in segments whose boundaries shift between passes. A chart is excluded
    from further passes as soon as it converges.
    """
    if nodes_per_task < _NUM_PASSES:
        raise ValueError("A stretch needs at least three nodes.")
    order = order.withColumn("quiet_passes", lit(0).cast("bigint"))
    converged_dfs = []
    is_converged = col("settled")
    while True:
        offset = len(converged_dfs) % _NUM_PASSES * (nodes_per_task // _NUM_PASSES)
        proposals = materialize(
            _propose_segment_orders(order, links, nodes_per_task, offset)
        )
        proposals, unconverged_count = materialize_with_count(
            _with_convergence_status(proposals), ~is_converged
        )
        converged_dfs.append(
            proposals.filter(is_converged).select(
                *_NODE_KEY_COLUMNS, "n", col("proposed").alias("place")
            )
        )
        if not unconverged_count:
            return union_all(converged_dfs)
        order = materialize(_apply_proposals(proposals.filter(~is_converged), links))


def reorder_nodes(charts: Diagrams, nodes_per_task: int = NODES_PER_TASK) -> DataFrame:
    """Return each node's ``new_idx`` along with its chart's crossing counts before and after reordering."""
    links = materialize(
        charts.pairs().filter(col("i") < col("j")).select("chart_id", "i", "j")
    )
    initial_order = charts.nodes().select(
        *_NODE_KEY_COLUMNS, "n", col("idx").alias("place")
    )
    new_order = minimize_crossings(initial_order, links, nodes_per_task).select(
        *_NODE_KEY_COLUMNS, col("place").alias("new_idx")
    )
    both_orders = new_order.withColumn("old_idx", col("idx"))
    counts = count_crossings(
        both_orders, links, crossings_before="old_idx", crossings_after="new_idx"
    )
    return skew_join(new_order, counts, ["chart_id"], "left").fillna(
        0, ["crossings_before", "crossings_after"]
    )
