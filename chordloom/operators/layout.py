"""Compute chord diagram angles from weights.

Nodes are indexed by ``idx`` in 0..n-1, and cells are the positive weights as ``i, j, value``.
The ``by`` columns identify a diagram and are empty when there is only one. Cost scales with the
number of nodes plus cells, never quadratically with the number of nodes.

Positions on the circle are running totals of integer weights, converted to angles once at the end:

    angle = units_before * radians_per_unit + padding * idx

The functions implement the individual steps, and ``Diagrams`` chains them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    raise_error,
    sequence,
    stack,
    struct,
    when,
)

from chordloom.functions.geometry import (
    TOTAL_PADDING,
    padding_fits,
    subgroup_index,
    radians_per_unit,
)
from chordloom.functions.totals import try_cast_bigint, to_wide_decimal
from chordloom.operators.joins import union_all, join_totals
from chordloom.operators.ordering import (
    get_block_id,
    top_n_per_group,
    with_row_number,
    with_running_total,
)
from chordloom.sources.scratch import materialize_with_count, materialize_with_metrics

ChordOrder = Callable[[Column], Column]

ANGLE_COLUMNS = ["source_start", "source_end", "target_start", "target_end"]

# A diagram with this many nodes has at most 262,144 cells, which easily fits in a single task.
SMALL_DIAGRAM_MAX_NODES = 512


def build_diagram_nodes(members: DataFrame, order_by: str) -> DataFrame:
    """Index ``members`` as the ``n`` nodes of one diagram, with ``padding`` scaled to fit any node count."""
    nodes, n = materialize_with_count(with_row_number(members, "idx", (), [order_by]))
    return nodes.withColumns(
        {"n": lit(n).cast("bigint"), "padding": lit(TOTAL_PADDING / max(n, 1))}
    )


def with_node_strength(
    nodes: DataFrame, cells: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``strength``, the sum of each node's distinct cells as a wide decimal (0 for isolated nodes)."""
    cells = cells.select(*by, col("i").alias("idx"), "j", "value").distinct()
    strengths = cells.groupBy(*by, "idx").agg(
        F.sum(to_wide_decimal(col("value"))).alias("strength")
    )
    return nodes.join(strengths, [*by, "idx"], "left").fillna({"strength": 0})


def with_angular_scale(df: DataFrame) -> DataFrame:
    """Add ``radians_per_unit`` to rows that include their diagram's ``n``, ``padding`` and ``total``.

    The scale is null if the diagram has no weight. Padding that fills the circle would make it negative,
    so it raises an error instead.
    """
    n, padding = col("n"), col("padding")
    scale = when(padding_fits(n, padding), radians_per_unit(n, padding, col("total")))
    return df.withColumn(
        "radians_per_unit",
        scale.otherwise(raise_error("The gaps do not fit in a circle.")),
    )


def _with_angles(df: DataFrame, idx_col: str, width_col: str) -> DataFrame:
    units = col("units_before")
    padding_offset = col("padding") * col(idx_col)
    scale = col("radians_per_unit")
    return with_angular_scale(df).withColumns(
        {
            "start_angle": units * scale + padding_offset,
            "end_angle": (units + col(width_col)) * scale + padding_offset,
        }
    )


def compute_node_intervals(
    nodes: DataFrame, by: Sequence[str] = (), bounded: bool = False
) -> DataFrame:
    """Add ``start_angle`` and ``end_angle`` to nodes that have ``strength``, ``n`` and ``padding``.

    Angles are correct for any total. ``strength``, ``units_before`` and ``total`` are null if they overflow bigint.
    """
    with_offsets = with_running_total(
        nodes,
        "units_before",
        to_wide_decimal(col("strength")),
        by,
        ["idx"],
        get_block_id("idx"),
        total="total",
        bounded=bounded,
    )
    bigint_cols = {
        name: try_cast_bigint(name) for name in ("strength", "units_before", "total")
    }
    return _with_angles(with_offsets, "idx", "strength").withColumns(bigint_cols)


def assign_cell_slots(cells: DataFrame) -> DataFrame:
    """Add each cell's ``slot`` within its node. ``cells`` must include the diagram's ``n``."""
    return cells.withColumn("slot", subgroup_index(col("i"), col("j"), col("n")))


def with_mirror_value(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Attach the value of cell (j, i) to cell (i, j) as ``mirror_value``, zero-filling a missing direction."""
    i = col("i")
    j = col("j")
    value = col("value")
    zero = lit(0).cast("bigint")
    both_directions = stack(lit(2), i, j, value, zero, j, i, zero, value).alias(
        "i", "j", "value", "mirror_value"
    )
    return (
        cells.select(*by, both_directions)
        .groupBy(*by, "i", "j")
        .agg(F.max("value").alias("value"), F.max("mirror_value").alias("mirror_value"))
    )


def compute_cell_intervals(
    cells: DataFrame, by: Sequence[str] = (), bounded: bool = False
) -> DataFrame:
    """Compute each cell's interval on its node's arc, in slot order. ``cells`` must include ``n`` and ``padding``.

    The missing direction of a one-way edge gets a zero-width interval, which its chord tapers to.
    """
    with_slots = assign_cell_slots(
        with_mirror_value(cells, [*by, "n", "padding"]).drop("mirror_value")
    )
    with_offsets = with_running_total(
        with_slots,
        "units_before",
        to_wide_decimal(col("value")),
        by,
        ["i", "slot"],
        total="total",
        bounded=bounded,
    )
    return _with_angles(with_offsets, "i", "value").select(
        *by, "i", "j", "value", "start_angle", "end_angle"
    )


def pair_mirror_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per pair ``i <= j``, with cell (i, j) as struct ``fwd`` and cell (j, i) as ``rev``.

    Each struct holds the cell's row index as ``idx``, its ``value`` (0 if absent) and its other columns.
    """
    extra_cols = [
        name for name in cells.columns if name not in (*by, "i", "j", "value")
    ]
    keyed_cells = cells.withColumns(
        {"row": col("i"), "i": least("i", "j"), "j": greatest("i", "j")}
    )

    def build_side_struct(idx_col: str) -> Column:
        def get_side_value(name: str) -> Column:
            return F.max(when(col("row") == col(idx_col), col(name)))

        value = coalesce(get_side_value("value"), lit(0)).alias("value")
        return struct(
            col(idx_col).alias("idx"),
            value,
            *[get_side_value(name).alias(name) for name in extra_cols],
        )

    return keyed_cells.groupBy(*by, "i", "j").agg(
        build_side_struct("i").alias("fwd"), build_side_struct("j").alias("rev")
    )


def filter_nonzero_pairs(pairs: DataFrame) -> DataFrame:
    """Keep the pairs with a nonzero weight in either direction."""
    return pairs.filter((col("fwd.value") != 0) | (col("rev.value") != 0))


def orient_pairs(pairs: DataFrame) -> DataFrame:
    """Make the higher-weight side the ``source`` and the other the ``target``. On a tie, ``fwd`` is the source."""
    fwd, rev = col("fwd"), col("rev")
    is_reversed = rev["value"] > fwd["value"]
    sides = {
        "source": when(is_reversed, rev).otherwise(fwd),
        "target": when(is_reversed, fwd).otherwise(rev),
    }
    return pairs.withColumns(sides).drop("fwd", "rev")


def rank_pairs(
    chords: DataFrame,
    by: Sequence[str] = (),
    order: ChordOrder = desc,
    limit: int | None = None,
    bounded: bool = False,
) -> DataFrame:
    """Add ``chord_rank``, the 1-based drawing order, and optionally keep only the first ``limit`` chords.

    ``order`` builds the sort key from an exact integer that sorts like the mean of a chord's two
    values. Ties are broken by lower ``i``, then lower ``j``.
    """
    # The sum minus the maximum bigint never overflows, and sorts much faster than a wide decimal.
    sort_keys = [
        order(col("source.value") - (2**63 - 1 - col("target.value"))),
        "i",
        "j",
    ]
    if limit is None:
        return with_row_number(
            chords, "chord_rank", by, sort_keys, start=1, bounded=bounded
        )
    return top_n_per_group(chords, "chord_rank", by, sort_keys, limit)


def flatten_chords(chords: DataFrame) -> DataFrame:
    """Flatten the ``source`` and ``target`` structs into columns such as ``source_idx`` and ``target_start``."""
    flattened_cols = [
        col(side)[field].alias(f"{side}_{field.removesuffix('_angle')}")
        for side in ("source", "target")
        for field in chords.schema[side].dataType.names
    ]
    return chords.select("*", *flattened_cols).drop("source", "target", "i", "j")


@dataclass(frozen=True)
class Diagrams:
    """A collection of chord diagrams of any size, with methods to compute their layouts.

    Small diagrams are repartitioned by diagram once, and every later step reuses that partitioning.
    Large diagrams go through the same steps in blocks, so that none is processed by a single task.
    """

    frames: DataFrame
    cells: DataFrame
    by: Sequence[str]
    size_classes: Sequence[bool]

    @classmethod
    def of(
        cls,
        frames: DataFrame,
        cells: DataFrame,
        by: Sequence[str],
        small_nodes: int = SMALL_DIAGRAM_MAX_NODES,
    ) -> Self:
        """Build from ``frames`` (each diagram's ``n`` and ``padding``). Duplicate and orphan cells are allowed."""
        frames = frames.select(
            *by, "n", "padding", (col("n") <= small_nodes).alias("is_small")
        )
        frames, metrics = materialize_with_metrics(
            frames, every=bool_and("is_small"), some=bool_or("is_small")
        )
        return cls(
            frames, cells, by, sorted({bool(is_small) for is_small in metrics.values()})
        )

    @classmethod
    def single(cls, nodes: DataFrame, cells: DataFrame) -> Self:
        """Build a single diagram from ``nodes`` that all include its ``n`` and ``padding``."""
        return cls(
            nodes.select("n", "padding", lit(False).alias("is_small")).limit(1),
            cells,
            (),
            [False],
        )

    def nodes(self) -> DataFrame:
        """Explode ``frames`` into one row per node ``idx``."""
        return self.frames.filter(col("n") > 0).withColumn(
            "idx", explode(sequence(lit(0), col("n") - 1))
        )

    def framed_cells(self) -> DataFrame:
        """Join cells to their diagram's ``n`` and ``padding``, dropping cells with no match in ``frames``."""
        return join_totals(
            self.cells.select(*self.by, "i", "j", "value"), self.frames, self.by
        )

    def _per_size_class(
        self, transform: Callable[[DataFrame, bool], DataFrame]
    ) -> DataFrame:
        results = []
        for is_small in self.size_classes:
            cells = (
                self.framed_cells().filter(col("is_small") == is_small).drop("is_small")
            )
            results.append(
                transform(cells.repartition(*self.by) if is_small else cells, is_small)
            )
        return union_all(results)

    def node_arcs(self) -> DataFrame:
        """Return every node with its ``strength``, angles and angular scale."""

        def compute_arcs(cells: DataFrame, is_small: bool) -> DataFrame:
            nodes = self.nodes().filter(col("is_small") == is_small).drop("is_small")
            return compute_node_intervals(
                with_node_strength(nodes, cells, self.by), self.by, is_small
            )

        return self._per_size_class(compute_arcs)

    def cell_arcs(self) -> DataFrame:
        """Return every cell that is a chord endpoint, with its angles."""
        return self._per_size_class(
            lambda cells, is_small: compute_cell_intervals(cells, self.by, is_small)
        )

    def chords(self, order: ChordOrder | None = desc) -> DataFrame:
        """Return the full layout as a flat table of chords, ranked unless ``order`` is None."""

        def compute_chords(cells: DataFrame, is_small: bool) -> DataFrame:
            chords = orient_pairs(
                filter_nonzero_pairs(
                    pair_mirror_cells(
                        compute_cell_intervals(cells, self.by, is_small), self.by
                    )
                )
            )
            return flatten_chords(
                rank_pairs(chords, self.by, order, bounded=is_small)
                if order
                else chords
            )

        return self._per_size_class(compute_chords)

    def pairs(self) -> DataFrame:
        """Return each node pair with its values in both directions, without computing angles."""
        return pair_mirror_cells(
            self.framed_cells().select(*self.by, "i", "j", "value"), self.by
        )
