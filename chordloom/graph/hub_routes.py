"""Shortest paths through the largest hubs for many node pairs, using one breadth-first search per hub.

The search from a hub excludes the hubs earlier in the list, so every path through a hub is attributed
to exactly one of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    broadcast,
    ceil,
    col,
    explode,
    floor,
    lit,
    max_by,
    product,
    sequence,
)

from chordloom.functions.draws import uniform
from chordloom.graph.core import Adjacency, Graph
from chordloom.operators.joins import skew_join, union_all
from chordloom.operators.ordering import with_running_total
from chordloom.sources.scratch import materialize, materialize_with_count

_VISIT = ["hub", "node"]


@dataclass(frozen=True)
class HubSearches:
    """Results of a breadth-first search from each hub.

    ``reached`` has ``hub, node, distance, paths``; ``arrivals`` has the number of ``paths`` via each predecessor ``src``.
    """

    reached: DataFrame
    arrivals: DataFrame

    @classmethod
    def run(cls, graph: Graph, hubs: Sequence[int]) -> Self:
        def hub_rank(column: str) -> Column:
            return array_position(lit(list(hubs)).cast("array<bigint>"), col(column))

        seeds = graph.nodes.filter(col("node").isin(hubs))
        levels = [
            seeds.select(col("node").alias("hub"), "node", lit(1.0).alias("paths"))
        ]
        arrivals = []
        count = 1
        with Adjacency(graph.arcs.select("src", "dst"), graph.arc_count) as adjacency:
            while count:
                messages = adjacency.send(levels[-1]).filter(
                    ~hub_rank("node").between(1, hub_rank("hub"))
                )
                unvisited, count = materialize_with_count(
                    skew_join(messages, union_all(levels[-2:]), _VISIT, "left_anti")
                )
                arrivals.append(unvisited)
                levels.append(
                    materialize(
                        unvisited.groupBy(*_VISIT).agg(F.sum("paths").alias("paths"))
                    )
                )
        reached = union_all(
            [
                level.withColumn("distance", lit(depth))
                for depth, level in enumerate(levels)
            ]
        )
        return cls(reached, union_all(arrivals))

    def routes(self, sample: DataFrame) -> DataFrame:
        """For each ``pair, ends`` row, return the ``length`` and number of shortest ``paths`` via each ``hub``."""
        legs = sample.select("pair", explode("ends").alias("node")).join(
            self.reached, "node"
        )
        candidate_routes = legs.groupBy("pair", "hub").agg(
            F.count("*").alias("legs"),
            F.sum("distance").alias("length"),
            product("paths").alias("paths"),
        )
        return candidate_routes.filter(col("legs") == 2).drop("legs")

    def inner_nodes(self, selected_routes: DataFrame) -> DataFrame:
        """For each ``pair, ends, hub`` row, sample a shortest path via the hub and return its interior ``node``s."""
        endpoints = selected_routes.select("pair", "hub", explode("ends").alias("node"))
        path_nodes = [
            selected_routes.filter(~array_contains("ends", col("hub"))).select(
                col("hub").alias("node")
            )
        ]
        not_at_hub = col("node") != col("hub")
        walkers, count = materialize_with_count(endpoints.filter(not_at_hub))
        while count:
            intervals = self._wheel(walkers)
            slot_counts = (
                intervals.filter(col("low") == 0).select(*_VISIT, "slots").distinct()
            )
            draws = skew_join(walkers, slot_counts, _VISIT).withColumn(
                "draw", uniform("pair", *_VISIT) * col("slots")
            )
            matches = skew_join(
                draws.withColumn("slot", floor("draw")),
                intervals.drop("slots"),
                [*_VISIT, "slot"],
            )
            next_hops = (
                matches.filter(col("low") < col("draw"))
                .groupBy("pair", *_VISIT)
                .agg(max_by("src", "low"))
            )
            walkers, count = materialize_with_count(
                next_hops.drop("node").toDF("pair", *_VISIT).filter(not_at_hub)
            )
            path_nodes.append(walkers.select("node"))
        return union_all(path_nodes)

    def _wheel(self, walkers: DataFrame) -> DataFrame:
        """Build the roulette-wheel selection table for the predecessors of the nodes in ``walkers``.

        Each predecessor gets an interval of ``[0, slots)`` that starts at ``low`` and is proportional to its
        path count. Intervals are bucketed into unit-width slots, so a random draw joins only to the few
        predecessors that overlap its slot, however many the node has.
        """
        # Safe to broadcast: there are at most two walkers per sampled pair, regardless of graph size.
        arrivals = materialize(
            self.arrivals.join(broadcast(walkers.select(*_VISIT)), _VISIT, "left_semi")
        )
        slot_counts = arrivals.groupBy(*_VISIT).agg(F.count("*").alias("slots"))
        cumulative = with_running_total(
            arrivals, "before", col("paths"), _VISIT, ["src"], total="total"
        )
        scale = col("slots") / col("total")
        low = col("before") * scale
        high = (col("before") + col("paths")) * scale
        slot = explode(sequence(floor(low), ceil(high))).alias("slot")
        return materialize(
            skew_join(cumulative, slot_counts, _VISIT).select(
                *_VISIT, "src", "slots", low.alias("low"), slot
            )
        )
