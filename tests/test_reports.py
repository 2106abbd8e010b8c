import os

import pytest

from smeltery.plans import reports, reports_oracle
from tests.compare import assert_same

CASES = ["daily_production_load", "received_time_offset", "hot_metal_analysis_load", "detect_header_by_labels",
         "section_until_marker", "sheet_timestamp", "crosstab_lookup", "stock_retractions", "fixed_header_table",
         "two_row_header", "positional_columns", "detect_header_by_score", "resolve_material_alias",
         "resolve_material_code", "stock_pivot", "material_stock_load", "alias_row_lookup", "token_overlap_match",
         "sheet_by_period", "elastic_table"]


@pytest.mark.parametrize("name", CASES)
def test_reports_against_reference_sql(spark, data_dir, name):
    assert_same(getattr(reports, name)(spark, data_dir), data_dir, getattr(reports_oracle, f"{name.upper()}_SQL"))


def test_odd_rows(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for name in ["daily_production_load", "hot_metal_analysis_load"]:
        assert_same(getattr(reports, name)(spark, odd), odd, getattr(reports_oracle, f"{name.upper()}_SQL"))
