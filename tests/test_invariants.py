"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from frames import canonical

from screenlab.operators import distributions, features, screening
from screenlab.sources.tables import load_table


@pytest.fixture(scope="module")
def wide(spark, sf001):
    return load_table(spark, sf001, "screen_wide")


@pytest.mark.parametrize("parts", [1, 13])
def test_screening_is_partition_independent(spark, wide, parts):
    feats = ["GROWTH_PROPERTIES", "MSI_STATUS"]
    base = screening.screen_features(wide, "TCGA_DESC", feats, "LN_IC50", 100, 10).collect()
    moved = screening.screen_features(wide.repartition(parts), "TCGA_DESC", feats, "LN_IC50", 100, 10).collect()
    assert base and canonical(base, 12) == canonical(moved, 12)


@pytest.mark.parametrize("parts", [1, 13])
def test_box_stats_and_codes_are_partition_independent(spark, wide, parts):
    base = distributions.box_stats(wide, "LN_IC50", ["TCGA_DESC"]).collect()
    moved = distributions.box_stats(wide.repartition(parts), "LN_IC50", ["TCGA_DESC"]).collect()
    assert canonical(base, 12) == canonical(moved, 12)
    cols = ["TARGET", "GROWTH_PROPERTIES"]
    v1 = features.label_vocabulary(wide, cols).collect()
    v2 = features.label_vocabulary(wide.repartition(parts), cols).collect()
    assert sorted(map(tuple, v1)) == sorted(map(tuple, v2))
