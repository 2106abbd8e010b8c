import pytest
from smeltery.plans import sinks, sinks_oracle
from tests.compare import assert_same


@pytest.mark.parametrize("name", ["prepare_payload", "import_audit", "metric_points"])
def test_sinks_against_reference_sql(spark, data_dir, name):
    assert_same(getattr(sinks, name)(spark, data_dir), data_dir, getattr(sinks_oracle, f"{name.upper()}_SQL"))
