"""Jobs that read network files rather than tables from the input directory."""

from pyspark.sql import DataFrame, SparkSession

from chordloom.functions.geometry import NODE_PADDING
from chordloom.operators.written_networks import build_network_chords
from chordloom.sources.network_reader import read_network_files
from chordloom.sources.output import JobOutput


def chart_network_files(
    spark: SparkSession,
    input_dir: str | list[str],
    output_dir: str | None = None,
    padding: float = NODE_PADDING,
) -> DataFrame:
    """Write chords for every network in a directory of documents, published files or line-delimited nodes."""
    output = JobOutput(spark, output_dir)
    chords = build_network_chords(
        read_network_files(spark, input_dir, output), output, padding
    )
    return output.table("written_network_chords", chords)
