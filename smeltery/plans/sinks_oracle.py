"""Reference SQL (DuckDB dialect) for the sink rule jobs."""

_W = [f"hopper_{i}_act" for i in range(1, 20)]

PREPARE_PAYLOAD_SQL = f"""
SELECT row_id, site, charge_time - INTERVAL 330 MINUTE AS date_time, charge_no,
  {", ".join(f"CASE WHEN {w} > 0 THEN {w} END AS {w}" for w in _W)}
FROM charge_rows
WHERE site IS NOT NULL AND charge_time IS NOT NULL
  AND (charge_no IS NOT NULL OR {" OR ".join(f"{w} IS NOT NULL" for w in _W)})
"""

IMPORT_AUDIT_SQL = """
SELECT 'charge-' || sha256(report_file) AS import_batch_id, 'excel' AS source_type, 'charge' AS domain,
  report_file AS source_filename, min(site) AS site, count(*) AS row_count,
  count(*) FILTER (WHERE charge_time IS NULL) AS error_count, 'succeeded' AS status
FROM charge_rows GROUP BY report_file
"""

METRIC_POINTS_SQL = f"""
SELECT row_id, 'charge_data' AS measurement, time, tags, fields FROM (
  SELECT row_id, charge_time - INTERVAL 330 MINUTE AS time, MAP {{'site': site}} AS tags,
    map_from_entries(list_filter([{", ".join(f"{{'k': 'hopper_{i}', 'v': hopper_{i}_act}}" for i in range(1, 20))}],
                                 lambda e: e.v IS NOT NULL)) AS fields
  FROM charge_rows WHERE charge_time IS NOT NULL)
WHERE cardinality(fields) > 0
"""
