"""Each vector is replicated once per probed region, not once per probed cell."""

import numpy as np

from tests.support import make_df, collect_sorted
from townvoice.operators import cell_index


def test_vector_replication_is_bounded_by_region_count(spark, monkeypatch):
    points = np.random.default_rng(0).normal(size=(300, 8)).astype(np.float32)
    vectors = make_df(
        spark, "id long, embedding array<float>", list(enumerate(points.tolist()))
    )
    probe_row_counts = []
    original_join = cell_index.neighbor_join

    def counting_join(probes_df, *args):
        probe_row_counts.append(probes_df.count())
        return original_join(probes_df, *args)

    monkeypatch.setattr(cell_index, "neighbor_join", counting_join)
    neighbors = cell_index.approximate_neighbors(vectors, 1, visits=300, recall=0)
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert collect_sorted(neighbors, "id", "neighbor_id") == list(
        enumerate(scores.argmax(axis=1).tolist())
    )
    assert probe_row_counts[0] <= len(points) * cell_index.region_count(len(points), 2)
