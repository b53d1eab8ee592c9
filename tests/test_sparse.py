"""Products of sparse rows with a table."""

import numpy as np

from mise.operators import sparse


def test_products_equal_those_of_dense_rows(monkeypatch):
    monkeypatch.setattr(sparse, "BATCH_ENTRIES", 7)
    random = np.random.default_rng(1)
    sizes = np.array([3, 0, 1, 3, 12, 0, 3, 1])
    at, values, table = random.integers(0, 9, sizes.sum()), random.normal(size=sizes.sum()), random.normal(size=(9, 4))
    dense = np.zeros((len(sizes), 9))
    np.add.at(dense, (np.repeat(np.arange(len(sizes)), sizes), at), values)
    found = sparse.weighted_sums(sparse.batches_by_size(sizes), len(sizes), values, at, table)
    assert np.allclose(found, dense @ table)
    assert max(entries.size for _, entries in sparse.batches_by_size(np.full(50, 2))) <= 7
