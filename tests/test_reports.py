"""Report jobs write every intermediate report in full."""

from __future__ import annotations

import pytest

from basketry.plans import camp, geography, robots, spending
from helpers import assert_same, duck

VALID = "FROM camp_log WHERE regexp_full_match(individual_id, '[0-9]{1,18}')"
JOINED = "FROM cities c JOIN continents k ON c.country = k.country"

EXTREMES = f"""
SELECT country, max(total_amount), min(total_amount) FILTER (WHERE total_amount > 0)
FROM ({spending.REPORT_TOTALS_SQL}) GROUP BY country
"""


@pytest.mark.parametrize(
    "job, reports",
    [
        (camp.camp_log_job, {
            "row_count": f"SELECT count(*) {VALID}", "count_above_100": f"SELECT count(*) {VALID} AND cut_off > 100",
            "max_per_camp": f"SELECT camp_id, max(CAST(individual_id AS BIGINT)) {VALID} GROUP BY camp_id",
        }),
        (spending.spender_report, {"totals": spending.REPORT_TOTALS_SQL, "extremes": EXTREMES}),
        (geography.city_continent_report, {
            "flat": f"SELECT c.city, k.country, k.continent, k.region {JOINED}", "projected": f"SELECT c.city, k.continent, k.region {JOINED}",
        }),
        (robots.robot_record_conversions, {"table": robots.ROBOT_RECORD_CONVERSIONS_SQL, "converted": robots.ROBOT_RECORD_CONVERSIONS_SQL}),
    ],
)
def test_reports_are_written_in_full(spark, tables, scratch, job, reports):
    path = tables["sf0.001"]
    job(spark, path, report_dir=f"{scratch}/reports")
    for name, sql in reports.items():
        assert_same(spark.read.parquet(f"{scratch}/reports/{name}"), duck(path), sql)
