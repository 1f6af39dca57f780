"""Jobs that compute chord layouts from the stored catalogs: full network, by country and per artist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chordloom.operators import layout, neighbourhoods, network, summaries, ties, views
from chordloom.operators.joins import join_endpoints
from chordloom.operators.roster import NOT_APPLICABLE
from chordloom.plans.inputs import (
    load_catalog_arcs,
    load_catalog_edges,
    materialize_directory_edges,
)
from chordloom.sources.output import JobOutput
from chordloom.sources.tables import read_artist_directory, read_releases


def _build_artist_nodes(spark: SparkSession, input_dir: str) -> DataFrame:
    return layout.build_diagram_nodes(
        read_artist_directory(spark, input_dir).select("artist_id"), "artist_id"
    )


def _build_directed_diagram(
    nodes: DataFrame, label: str, flows: DataFrame
) -> DataFrame:
    """Compute directed chords from ``flows``, whose columns are (host ``label``, guest ``label``, weight)."""
    indexed_flows = join_endpoints(
        flows.toDF("i", "j", "value"),
        nodes.select(label, "idx"),
        label,
        {"i": "i", "j": "j"},
    )
    cells = indexed_flows.select(
        col("i_idx").alias("i"), col("j_idx").alias("j"), "value"
    )
    chords = views.label_chords(
        layout.Diagrams.single(nodes, cells).chords(order=None), nodes, label
    )
    return chords.select(
        f"source_{label}",
        f"target_{label}",
        "source_value",
        "target_value",
        *layout.ANGLE_COLUMNS,
    )


def network_chords(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ranked chords of the full network, with no limit on the number of artists."""
    nodes = _build_artist_nodes(spark, input_dir)
    chords = layout.Diagrams.single(
        nodes, network.build_roster_cells(nodes, load_catalog_edges(spark, input_dir))
    ).chords()
    chords = views.label_chords(
        chords, nodes.withColumnRenamed("artist_id", "id"), "id"
    )
    endpoint_columns = ["source_id", "target_id", "source_idx", "target_idx"]
    chords = chords.select(
        "chord_rank",
        *endpoint_columns,
        col("source_value").alias("weight"),
        *layout.ANGLE_COLUMNS,
    )
    return JobOutput(spark, output_dir).table("network_chords", chords)


def network_node_arcs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each artist's degree, strength, and start and end angles in the full network diagram."""
    nodes = _build_artist_nodes(spark, input_dir)
    arcs = layout.compute_node_intervals(
        ties.with_degrees(
            nodes, ties.build_roster_edges(nodes, read_releases(spark, input_dir))
        )
    )
    return arcs.select(
        "artist_id", "idx", "degree", "strength", "start_angle", "end_angle"
    )


def directed_chords(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the full network's directed chords, wide at the host; one-way edges taper to zero width."""
    nodes = _build_artist_nodes(spark, input_dir).withColumnRenamed("artist_id", "id")
    return _build_directed_diagram(nodes, "id", load_catalog_arcs(spark, input_dir))


def country_chords(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return directed chords for the network aggregated by host country and guest country."""
    directory = read_artist_directory(spark, input_dir).fillna(
        {"country": NOT_APPLICABLE}
    )
    flows = summaries.aggregate_flows_by_attribute(
        load_catalog_arcs(spark, input_dir), directory, "country"
    ).drop("pairs")
    return _build_directed_diagram(
        layout.build_diagram_nodes(directory.select("country").distinct(), "country"),
        "country",
        flows,
    )


def ego_charts(spark: SparkSession, input_dir: str, partners: int = 5) -> DataFrame:
    """Build each artist's ego network: the artist, its top collaborators and all edges among them."""
    return neighbourhoods.build_ego_networks(
        materialize_directory_edges(spark, input_dir), partners
    )
