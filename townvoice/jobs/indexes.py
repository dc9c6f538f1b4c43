"""Write and read vector clusterings and cell indexes."""

from dataclasses import asdict
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from townvoice.functions.vectors import is_zero_vector
from townvoice.operators.cell_index import (
    CellIndex,
    SearchBudget,
    describe_cells,
    cluster_vectors,
    region_count,
)
from townvoice.operators.clustering import (
    assign_cells,
    cached_points,
    centres_frame,
    initial_centres,
    kmeans,
)
from townvoice.operators.distribution import broadcast_if_small
from townvoice.operators.recall import TARGET_RECALL, tune_search_params
from townvoice.sources.layouts import ParquetLayout
from townvoice.sources.tables import Table
from townvoice.sources.workspace import materialize


def write_vector_cells(
    vectors: DataFrame, output_dir: str, num_cells: int = 32, num_iterations: int = 10
) -> DataFrame:
    """Cluster non-zero vectors with k-means, seeded from the vectors with the smallest ids.

    Writes the ``centres`` and ``assignments`` tables, and returns each id with its ``cell``,
    ``cell_size`` and ``similarity`` to the centroid.
    """
    spark = vectors.sparkSession
    id_column = vectors.columns[0]
    assignments = Table(spark, f"{output_dir}/assignments")
    with cached_points(
        vectors.filter(~is_zero_vector()).select(id_column, "embedding")
    ) as points:
        centroids = kmeans(
            points, initial_centres(points, id_column, num_cells), num_iterations
        )
        assignments.replace(assign_cells(points, centroids).drop("embedding"))
    Table(spark, f"{output_dir}/centres").replace(centres_frame(spark, centroids))

    assignments_df = assignments.read()
    cell_sizes = assignments_df.groupBy("cell").agg(count("*").alias("cell_size"))
    with_sizes = assignments_df.join(broadcast_if_small(cell_sizes, num_cells), "cell")
    return with_sizes.select(id_column, "cell", "cell_size", "similarity")


def _index_tables(spark: SparkSession, index_dir: str) -> tuple[Table, Table]:
    # Searches prune whole row groups, so each should contain only a few cells.
    cell_layout = ParquetLayout(
        ("cell",), bulky=("embedding", "centre"), group_rows=1024
    )
    return Table(spark, f"{index_dir}/entries", layout=cell_layout), Table(
        spark, f"{index_dir}/cells"
    )


def write_cell_index(
    vectors: DataFrame,
    index_dir: str,
    sample_queries: DataFrame | None = None,
    target_recall: float = TARGET_RECALL,
) -> None:
    """Assign all vectors to cells and write the ``entries`` and ``cells`` tables to `index_dir`.

    Both tables are tagged with a build id so that a search never mixes two builds. If
    `sample_queries` is given, also stores the search budget that `tune_search_params` selects for
    `target_recall`.
    """
    entries, cells = _index_tables(vectors.sparkSession, index_dir)
    with cached_points(vectors) as points:
        build_metadata = {"build": uuid4().hex, "size": points.count()}
        _, _, assignments = cluster_vectors(
            points, region_count(build_metadata["size"])
        )
        entries.replace(assignments.withMetadata("cell", build_metadata))
    cell_stats = describe_cells(entries.read())
    if sample_queries is not None:
        cell_stats = materialize(cell_stats)
        index = CellIndex(
            entries.read().drop("region", "centre"), cell_stats, build_metadata["size"]
        )
        budget = tune_search_params(sample_queries, index, recall=target_recall)
        cell_stats = cell_stats.withMetadata("size", asdict(budget))
    cells.replace(cell_stats.withMetadata("cell", build_metadata))


def read_cell_index(spark: SparkSession, index_dir: str) -> CellIndex:
    """Load the index written to `index_dir` by `write_cell_index`."""
    entries, cells = (table.read() for table in _index_tables(spark, index_dir))
    build_metadata = entries.schema["cell"].metadata
    if build_metadata != cells.schema["cell"].metadata:
        raise ValueError(f"the last build of the index in {index_dir} did not finish")
    budget = SearchBudget(**cells.schema["size"].metadata)
    return CellIndex(
        entries.drop("region", "centre"), cells, build_metadata["size"], budget
    )
