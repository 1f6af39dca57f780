"""Approximate neighbourhood sizes and harmonic closeness, without a BFS from every node."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_or,
    coalesce,
    col,
    desc,
    expr,
    getbit,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    length,
    lit,
    when,
    xxhash64,
)

from chordloom.graph.core import Adjacency, Graph
from chordloom.operators.joins import union_all
from chordloom.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_count,
)

# Sketches of 2^11 registers have a standard error of 2.3%.
SKETCH_PRECISION = 11

# A sketch costs hundreds of times more to send than a scalar, so each task gets fewer arcs.
_ARCS_PER_TASK = 2_000

# Maximum number of sketches that are each encoded as one bit of a 64-bit mask.
_COMMON_SKETCHES = 32

_METRIC_COLUMNS = ["degree", "others", "within_two", "within_three", "harmonic"]


def _common_sketches(neighbourhoods: DataFrame, precision: int) -> Column:
    """Return an array of the sketches most expensive to send: those of hubs and those shared by many nodes.

    Estimates can depend on merge order. They do not once the merge includes a full-size sketch that
    is unchanged by a union with itself, so only such sketches qualify.
    """
    is_order_independent = (length("sketch") > 2**precision) & (
        hll_union("sketch", "sketch") == col("sketch")
    )
    sketch_costs = (
        neighbourhoods.filter(is_order_independent)
        .groupBy(xxhash64("sketch"))
        .agg(
            F.sum(col("degree") * length("sketch")).alias("cost"),
            F.min("node").alias("node"),
        )
    )
    representative_nodes = [
        row["node"]
        for row in sketch_costs.orderBy(desc("cost"), "node").take(_COMMON_SKETCHES)
    ]
    sketches = (
        neighbourhoods.filter(col("node").isin(representative_nodes))
        .select("sketch")
        .collect()
    )
    return array(*[lit(sketch) for (sketch,) in sketches]).cast("array<binary>")


def _merge_neighbour_sketches(
    adjacency: Adjacency, neighbourhoods: DataFrame, changed: DataFrame, precision: int
) -> DataFrame:
    """Merge into each node's sketch the sketches of its neighbours in ``changed``.

    Common sketches are dictionary-encoded as bits and merged only once, however many neighbours send them.
    """
    common_sketches = _common_sketches(changed, precision)
    position = col("place")
    sketch = col("sketch")

    def encode_sketches(df: DataFrame) -> DataFrame:
        indexed = df.withColumn(
            "place", array_position(common_sketches, sketch).cast("int")
        )
        return indexed.withColumn("sketch", when(position == 0, sketch))

    received = (
        union_all(
            [
                encode_sketches(neighbourhoods),
                adjacency.send(encode_sketches(changed.select("node", "sketch"))),
            ]
        )
        .groupBy("node")
        .agg(
            when(F.count(sketch) > 0, hll_union_agg(sketch)).alias("sketch"),
            bit_or(expr("shiftleft(1L, place)")).alias("places"),
            *[F.max(name).alias(name) for name in _METRIC_COLUMNS],
        )
    )
    decoded = F.filter(
        common_sketches, lambda _, index: getbit("places", index + 1) == 1
    )
    merged = aggregate(decoded, sketch, lambda acc, x: coalesce(hll_union(acc, x), x))
    return received.select("node", merged.alias("sketch"), *_METRIC_COLUMNS)


def estimate_neighbourhood_sizes(
    graph: Graph, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Return each node's ``degree`` and estimates of ``within_two``, ``within_three`` and ``harmonic`` closeness.

    Each node holds a HyperLogLog sketch of the nodes within a given radius, and merging its neighbours'
    sketches extends the radius by one hop (Boldi and Vigna's HyperBall). Isolated nodes have no row.
    """
    degrees = materialize(graph.degrees())
    one_hop = graph.arcs.select(col("src").alias("node"), "dst").union(
        degrees.select("node", "node")
    )
    neighbourhoods = (
        one_hop.groupBy("node")
        .agg(hll_sketch_agg("dst", precision).alias("sketch"))
        .join(degrees, "node")
    )
    neighbourhoods = materialize(
        neighbourhoods.select(
            "node", "sketch", *[col("degree").alias(name) for name in _METRIC_COLUMNS]
        )
    )
    changed = neighbourhoods
    with Adjacency(
        graph.arcs.select("src", "dst"), graph.arc_count, _ARCS_PER_TASK
    ) as adjacency:
        for distance in count(2):
            added = greatest(hll_sketch_estimate("sketch") - 1 - col("others"), lit(0))
            merged = _merge_neighbour_sketches(
                adjacency, neighbourhoods, changed, precision
            ).withColumn("added", added)
            reached = col("others") + col("added")
            updates = {
                "others": reached,
                "harmonic": col("harmonic") + col("added") / distance,
            }
            updates |= {
                name: reached
                for name, limit in (("within_two", 2), ("within_three", 3))
                if distance <= limit
            }
            expanded, changed_count = materialize_with_count(
                merged.withColumns(updates), col("added") > 0
            )
            drop_materialized(neighbourhoods)
            neighbourhoods, changed = expanded, expanded.filter(col("added") > 0)
            if not changed_count:
                return neighbourhoods.select(
                    "node", "degree", "within_two", "within_three", "harmonic"
                )
