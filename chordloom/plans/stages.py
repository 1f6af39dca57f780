"""Jobs that expose the intermediate tables of the build and layout pipelines, one job per stage.

Use them to debug an unexpected result, such as an edge weight or a chord's start angle: run the
preceding stage and inspect its rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chordloom.functions import geometry
from chordloom.functions.totals import try_cast_bigint
from chordloom.operators import (
    catalog,
    credits,
    layout,
    network,
    profiles,
    roster,
    saves,
    ties,
    views,
)
from chordloom.plans.inputs import (
    CHART_KEY,
    load_chart_checks,
    read_pages,
    read_saves,
    read_searches,
    load_valid_charts,
)
from chordloom.sources import documents, network_writer
from chordloom.sources.matrices import VALID_STATUSES
from chordloom.sources.output import JobOutput
from chordloom.sources.scratch import materialize
from chordloom.sources.tables import read_artist_directory, read_releases, read_table

_LINEUP = ["lineup_id"]
_RELEASE = [*catalog.RELEASE_KEY_COLUMNS, "release_id", "title"]


def _slots(spark: SparkSession, input_dir: str) -> DataFrame:
    return roster.select_best_hits(read_searches(spark, input_dir))


def _load_fetched_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    return catalog.get_latest_catalog(read_pages(spark, input_dir, with_media=False))


def _load_fetched_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    pages = credits.with_guest_lists_per_release(read_pages(spark, input_dir))
    return ties.build_weighted_edges(
        credits.listed_guests(catalog.get_latest_catalog(pages))
    )


def _build_lineup_matrices(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    rosters = materialize(roster.build_lineup_rosters(_slots(spark, input_dir)))
    return rosters, network.build_roster_cells(
        rosters, _load_fetched_edges(spark, input_dir), _LINEUP
    )


def _build_lineup_nodes(spark: SparkSession, input_dir: str) -> DataFrame:
    vectors = network.with_dense_rows(
        *_build_lineup_matrices(spark, input_dir), _LINEUP
    )
    return vectors.select(
        *_LINEUP, "idx", "artist_id", *roster.PROFILE_COLUMNS, "colaborations"
    )


def _load_stored_credits(spark: SparkSession, input_dir: str) -> DataFrame:
    return credits.distinct_credits(read_releases(spark, input_dir), "title")


def _build_node_arcs(spark: SparkSession, input_dir: str) -> DataFrame:
    return load_valid_charts(spark, input_dir).node_arcs()


def _build_chords(spark: SparkSession, input_dir: str) -> DataFrame:
    return layout.orient_pairs(load_valid_charts(spark, input_dir).pairs())


def best_hit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the search selected for each slot, with its top hit or the reason it is unresolved."""
    hit_id = col("hit.id").alias("artist_id")
    return _slots(spark, input_dir).select(
        *roster.SLOT_KEY, "search_id", "query_text", hit_id, "reason"
    )


def project_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw profile from the search response for each resolved slot."""
    resolved = roster.project_profile(
        _slots(spark, input_dir).filter(col("reason").isNull())
    )
    return resolved.select(
        *roster.SLOT_KEY, "artist_id", *roster.PROFILE_COLUMNS, "score"
    )


def classify_entity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the profile of each resolved slot after classifying it as a person or another entity."""
    return roster.get_resolved_profiles(_slots(spark, input_dir))


def index_roster(spark: SparkSession, input_dir: str) -> DataFrame:
    """Index all resolved artists, ordered by the first slot in which each appears."""
    members = roster.index_roster(
        classify_entity(spark, input_dir), (), roster.SLOT_KEY
    )
    return members.select("idx", "artist_id", "name", *roster.SLOT_KEY)


def recode_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the profile of each resolved slot with display labels applied."""
    labels = read_table(spark, input_dir, "display_labels")
    return profiles.apply_display_labels(
        classify_entity(spark, input_dir), labels, roster.PROFILE_COLUMNS
    )


def attach_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the stored releases whose owner is in the artist directory."""
    releases = read_releases(spark, input_dir).select(*_RELEASE).distinct()
    return catalog.filter_catalog_by_roster(
        read_artist_directory(spark, input_dir), releases
    )


def union_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union the stored catalogs (batch 0) with the latest fetched catalogs (batch 1)."""
    stored_releases = read_releases(spark, input_dir).select(*_RELEASE).distinct()
    return catalog.union_batches(
        stored_releases, _load_fetched_catalog(spark, input_dir).select(*_RELEASE)
    )


def release_count(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the stored releases per owner."""
    return catalog.release_count(read_releases(spark, input_dir))


def record_list(spark: SparkSession, input_dir: str) -> DataFrame:
    """Collect the titles of each owner's latest fetched catalog into an ordered list."""
    return catalog.record_list(_load_fetched_catalog(spark, input_dir))


def require_recording(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the stored track credits, excluding tracks without a recording."""
    return credits.require_recording(_load_stored_credits(spark, input_dir)).select(
        *credits.CREDIT
    )


def drop_self_credits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the credits on tracks with a recording, excluding the owner's own credits."""
    return credits.drop_self_credits(require_recording(spark, input_dir))


def keep_roster_credits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the guest credits whose credited artist is in the directory."""
    roster_credits = credits.keep_roster_credits(
        drop_self_credits(spark, input_dir), read_artist_directory(spark, input_dir)
    )
    return roster_credits.select(*credits.CREDIT)


def pair_evidence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct titles per host-guest pair in the directory; each adds 1 to the edge weight."""
    evidence = ties.get_distinct_evidence(
        credits.guest_credits(read_releases(spark, input_dir))
    )
    return ties.filter_to_roster(
        evidence, read_artist_directory(spark, input_dir), ties.ARC
    )


def symmetrize(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each edge between directory artists with its forward, backward and total weights."""
    return ties.symmetrize(
        ties.build_roster_arcs(
            read_artist_directory(spark, input_dir), read_releases(spark, input_dir)
        )
    )


def label_edges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the edges between all resolved artists from their fetched catalogs and add artist names."""
    return ties.label_edges(
        _load_fetched_edges(spark, input_dir), index_roster(spark, input_dir)
    )


def weight_vector(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each lineup member's dense weight vector."""
    vectors = network.with_dense_rows(
        *_build_lineup_matrices(spark, input_dir), _LINEUP
    )
    return vectors.select(*_LINEUP, "idx", "artist_id", "colaborations")


def complete_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each lineup's matrix in long format, including zero cells."""
    return network.build_dense_cells(*_build_lineup_matrices(spark, input_dir), _LINEUP)


def enrich_nodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each resolved artist with the titles and release count of its fetched catalog."""
    members = index_roster(spark, input_dir).drop(*roster.SLOT_KEY)
    return network.enrich_nodes(members, record_list(spark, input_dir))


def nest_document(spark: SparkSession, input_dir: str) -> DataFrame:
    """Serialize each lineup's network to the JSON document served to the chart page."""
    titles = materialize(_load_fetched_catalog(spark, input_dir))
    return network_writer.assemble_documents(
        _build_lineup_nodes(spark, input_dir), titles, _LINEUP
    )


def write_network(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lineups' networks as one JSON line per node, with dense weights."""
    titles = materialize(_load_fetched_catalog(spark, input_dir))
    path = JobOutput(spark, output_dir).path("lineup_nodes")
    return network_writer.write_network(
        _build_lineup_nodes(spark, input_dir), titles, path, _LINEUP
    )


def node_strength(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the strength (matrix row sum) of each node in every valid chart."""
    return _build_node_arcs(spark, input_dir).select(*CHART_KEY, "idx", "strength")


def total_scale(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each valid chart's node count, total weight and radians per unit of weight."""
    valid_charts = load_chart_checks(spark, input_dir).filter(
        col("status").isin(VALID_STATUSES)
    )
    return layout.with_angular_scale(valid_charts).select(
        *CHART_KEY, "n", try_cast_bigint("total"), "radians_per_unit"
    )


def node_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each chart node's arc and the cumulative weight of the preceding nodes."""
    return _build_node_arcs(spark, input_dir).select(
        *CHART_KEY, "idx", "units_before", "start_angle", "end_angle"
    )


def lower_half(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag whether each chart node's arc reaches the lower half of the circle."""
    in_lower_half = geometry.lower_half(col("start_angle"), col("end_angle")).alias(
        "lower_half"
    )
    return node_intervals(spark, input_dir).select(*CHART_KEY, "idx", in_lower_half)


def interval_anchors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each chart node's label anchor: the midpoint of its arc in page coordinates."""
    return views.with_interval_anchors(node_intervals(spark, input_dir)).select(
        *CHART_KEY, "idx", "mid", "x", "y"
    )


def rotate_partners(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the slot of each positive cell within its node's arc, for every valid chart."""
    cell_slots = layout.assign_cell_slots(
        load_valid_charts(spark, input_dir).framed_cells()
    )
    return cell_slots.select(*CHART_KEY, "i", "j", "slot").distinct()


def cell_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the angular interval of each cell that is a chord endpoint."""
    return load_valid_charts(spark, input_dir).cell_arcs()


def mirror_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pair the intervals of cells (i, j) and (j, i) in one row, before source and target are assigned."""
    pairs = layout.pair_mirror_cells(cell_intervals(spark, input_dir), CHART_KEY)
    start_cols = [
        col(f"{side}.start_angle").alias(f"{side}_start") for side in ("fwd", "rev")
    ]
    end_cols = [
        col(f"{side}.end_angle").alias(f"{side}_end") for side in ("fwd", "rev")
    ]
    return pairs.select(*CHART_KEY, "i", "j", *start_cols, *end_cols)


def nonzero_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return both directed weights for each pair of chart nodes where at least one is nonzero."""
    pairs = layout.filter_nonzero_pairs(load_valid_charts(spark, input_dir).pairs())
    return pairs.select(
        *CHART_KEY,
        "i",
        "j",
        *[col(f"{side}.value").alias(f"{side}_value") for side in ("fwd", "rev")],
    )


def orient_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each chord with its higher-weight endpoint as the source."""
    return layout.flatten_chords(_build_chords(spark, input_dir))


def rank_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the draw order of each chart's chords and the mean weight used as the sort key."""
    mean_value = ((col("source.value").cast("double") + col("target.value")) / 2).alias(
        "mean_value"
    )
    return layout.rank_pairs(_build_chords(spark, input_dir), CHART_KEY).select(
        *CHART_KEY, "chord_rank", "i", "j", mean_value
    )


def pair_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the DOM element id of each chord."""
    chord_key = geometry.pair_key(
        col("source.idx"), col("target.idx"), prefix=geometry.CHORD_KEY_PREFIX
    )
    return _build_chords(spark, input_dir).select(
        *CHART_KEY, "i", "j", chord_key.alias("chord_key")
    )


def node_cards(
    spark: SparkSession, input_dir: str, padding: float = geometry.NODE_PADDING
) -> DataFrame:
    """Build arcs and detail cards from each chart's latest saved document instead of its manually maintained lists."""
    validated = documents.validate_saves(
        saves.latest_saves(read_saves(spark, input_dir)), padding
    )
    arcs = views.compute_document_arcs(
        validated.filter(col("status").isin(VALID_STATUSES))
    )
    return views.node_cards(arcs, by=CHART_KEY)
