"""The search for near fingerprints against comparing all pairs."""

import numpy as np
import pytest

from matchday.llm import components, simhash


@pytest.mark.parametrize("most_bits, leaf_size", [(2, 256), (2, 2e-5), (0, 256), (3, 1e-3)])
def test_links_join_the_same_groups_as_all_pairs(spark, most_bits, leaf_size):
    rng = np.random.default_rng(most_bits)
    prints = rng.integers(0, 2**63, 1500, dtype=np.uint64)
    for _ in range(2):  # near copies, and near copies of those
        flips = rng.integers(0, 64, (1500, 2), dtype=np.uint64)
        prints = np.concatenate([prints, prints[-1500:] ^ (np.uint64(1) << flips[:, 0]) ^ (np.uint64(1) << flips[:, 1])])
    crowd = prints[0] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))  # one group much larger than the others
    prints = np.unique(np.concatenate([prints, crowd, np.array([0, 2**64 - 1], np.uint64)]))
    assert (simhash._depth(len(prints), most_bits, leaf_size) > 1) == (leaf_size < 1)
    table = spark.createDataFrame([(int(b),) for b in prints.view(np.int64)], "bits bigint")
    links = simhash.near_links(table, most_bits, leaf_size)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= most_bits)
    label = simhash._joined(len(prints), a, b)
    groups = {}
    for node, root in zip(prints.view(np.int64).tolist(), label.tolist()):
        groups.setdefault(root, set()).add(found.get(node, node))
    assert all(len(names) == 1 for names in groups.values())
    assert len(set().union(*groups.values())) == len(groups)
