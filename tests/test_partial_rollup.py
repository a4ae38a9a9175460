"""Gold tables finished from the partial rollup equal the direct rollups of silver."""

import pytest

from fleetlens.operators import gold
from fleetlens.plans.layers import silver_table
from tests.compare import compare_rows


@pytest.fixture(scope="module")
def silver(spark, data_dir):
    return silver_table(spark, f"{data_dir}/odd").cache()


@pytest.mark.parametrize(
    "direct, derived",
    [
        (gold.hourly_rollup, gold.hourly_from_partial),
        (gold.health_summary, gold.health_from_partial),
        (gold.location_rollup, gold.location_from_partial),
    ],
)
def test_derived_gold_equals_direct(silver, direct, derived):
    want = direct(silver).drop("gold_processing_timestamp")
    got = derived(gold.partial_rollup(silver)).drop("gold_processing_timestamp")
    assert got.columns == want.columns
    assert [f.dataType for f in got.schema.fields] == [f.dataType for f in want.schema.fields]
    missing, extra = compare_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    assert not missing and not extra, (missing[:2], extra[:2])
