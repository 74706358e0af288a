"""Where intermediate tables are stored, and for how long."""

from __future__ import annotations

import os
from unittest.mock import MagicMock

import pytest

from fieldlens.session import Successive, checkpoint_root


def test_each_step_replaces_the_table_before(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    stored = lambda: {name for name in os.listdir(root) if name.startswith("step-")} if os.path.isdir(root) else set()
    before, steps = stored(), Successive(spark)
    rows = steps.store(spark.range(10))
    for _ in range(3):
        rows = steps.store(rows.groupBy((rows.id + 1).alias("id")).count().select("id"))
        assert len(stored() - before) == 1
    assert sorted(r.id for r in rows.collect()) == list(range(3, 13))


def test_a_cluster_needs_a_shared_checkpoint_folder():
    cluster = MagicMock()
    cluster.conf.get.return_value = cluster.sparkContext.getCheckpointDir.return_value = None
    cluster.sparkContext.master = "spark://host:7077"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(cluster)
