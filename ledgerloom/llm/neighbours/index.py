"""Build, save and load the posting list index."""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.columns import bounded_sample
from ledgerloom.llm.neighbours.centroids import CentroidGraph
from ledgerloom.llm.neighbours.vectors import as_matrix, filter_valid_vectors
from ledgerloom.llm.storage import create_output_folder
from ledgerloom.sources.files import Location
from ledgerloom.sources.scratch import materialize

_SAMPLES_PER_LIST = 16


@dataclass(frozen=True)
class PostingIndex:
    """A centroid ``graph`` and its ``entries``: one row per vector, with its posting list ids in ``lists``."""

    graph: CentroidGraph
    entries: DataFrame


def build_index(
    df: DataFrame,
    list_size: int = 64,
    max_replicas: int = 4,
    replica_ratio: float = 1.1,
    max_sample_values: int = 2**23,
) -> PostingIndex:
    """Build an index over all rows with a valid ``vec_id`` and ``embedding``.

    Centroids are fitted on a sample of at most ``max_sample_values`` values (131,072 vectors at 64 dimensions), so
    that each is nearest to about ``list_size`` vectors. There is at most one per 16 sampled vectors, which bounds the
    graph that every task holds; past that cap, posting lists grow evenly. A vector near a boundary is assigned to up
    to ``max_replicas`` lists whose centroids are within ``replica_ratio`` times its minimum centroid distance.

    Rows with a null id, and vectors that are null, empty, zero or contain null or non-finite components, are
    skipped. Shorter vectors are zero-padded. Other columns are ignored, and empty input produces an empty index.
    """
    valid_df = filter_valid_vectors(df)
    norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    vector_count, dimensions, max_norm = valid_df.agg(
        F.count("*"), F.max(F.size("embedding")), F.max(norm)
    ).first()
    dimensions, max_norm = dimensions or 1, max_norm or 1.0
    sample = bounded_sample(
        valid_df,
        vector_count,
        max(max_sample_values // dimensions, 1),
        "vec_id",
        "embedding",
    ).toArrow()
    list_count = max(
        min(vector_count // list_size, len(sample) // _SAMPLES_PER_LIST), 1
    )
    graph = CentroidGraph.fit(
        as_matrix(sample["embedding"], dimensions), max_norm, list_count
    )

    @F.arrow_udf("array<int>")
    def assign_posting_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            list_ids = graph.assign(
                as_matrix(batch, dimensions), max_replicas, replica_ratio
            )
            yield pa.array(list_ids, pa.list_(pa.int32()))

    return PostingIndex(
        graph,
        materialize(valid_df.withColumn("lists", assign_posting_lists("embedding"))),
    )


def save_index(index: PostingIndex, folder: str) -> None:
    """Save an index to a new folder for reuse across Spark applications. ``graph.json`` is written last."""
    location = create_output_folder(index.entries.sparkSession, folder)
    graph = index.graph
    index.entries.write.parquet(str(location / "entries"))
    graph_data = {
        "longest": graph.longest,
        "dimensions": graph.dimensions,
        "centroids": graph.centroids.tolist(),
        "links": graph.links.tolist(),
    }
    (location / "graph.json").create_text(json.dumps(graph_data))


def load_index(spark: SparkSession, folder: str) -> PostingIndex:
    """Load an index from a folder that ``save_index`` has finished writing."""
    location = Location(spark, folder)
    graph_data = json.loads((location / "graph.json").read_text())
    centroids = np.array(graph_data["centroids"]).reshape(
        -1, graph_data["dimensions"] + 1
    )
    graph = CentroidGraph(
        graph_data["longest"], centroids, np.array(graph_data["links"], np.int64)
    )
    return PostingIndex(graph, spark.read.parquet(str(location / "entries")))
