"""Laws the reports must satisfy on the test tables, whatever the data."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridlens.catalog import CampusTables
from gridlens.operators import breakdown, cleaning, rollups

AS_OF = "2025-05-01 00:00:00"


def test_peak_valley_shares_add_to_100(spark, tables_dir):
    readings = CampusTables(spark, tables_dir).readings
    for hours in (24, 168, 720):
        row = rollups.peak_valley(readings, AS_OF, hours).collect()[0]
        if row["peak"] or row["valley"]:
            assert abs(row["peak_ratio"] + row["valley_ratio"] - 100) <= 0.1


def test_shares_add_to_100(spark, tables_dir):
    readings = CampusTables(spark, tables_dir).readings
    shares = [r["share_pct"] for r in rollups.share_of_total(readings, AS_OF, 168).collect()]
    assert abs(sum(shares) - 100) <= 0.05 * len(shares)


def test_three_usage_rows_per_reading(spark, tables_dir):
    t = CampusTables(spark, tables_dir)
    usage = breakdown.usage_breakdown(t.readings, t.buildings)
    assert usage.count() == 3 * t.readings.count()
    assert usage.groupBy("id").count().filter("count != 3").count() == 0


def test_clean_rows_are_a_subset_of_raw_rows(spark, tables_dir):
    readings = CampusTables(spark, tables_dir).readings
    cleaned = cleaning.clean_readings(readings)
    assert cleaned.join(readings, "id", "left_anti").count() == 0
    assert cleaned.count() <= cleaning.dedup_first(readings).count()


def test_histogram_never_exceeds_total(spark, tables_dir):
    alerts = CampusTables(spark, tables_dir).alerts
    for status in (None, "open", "resolved"):
        rows = {r["severity"]: r["alert_count"] for r in rollups.alert_overview(alerts, status).collect()}
        assert rows["info"] + rows["warning"] + rows["critical"] <= rows["all"]


def test_peak_plus_valley_is_the_sum_of_hourly_means(spark, tables_dir):
    readings = CampusTables(spark, tables_dir).readings
    row = rollups.peak_valley(readings, AS_OF, 24).collect()[0]
    means = (
        readings.filter((F.col("event_time") >= F.lit("2025-04-30 00:00:00").cast("timestamp")) & F.col("value").isNotNull())
        .groupBy(F.hour("event_time").alias("h"), "building_id")
        .agg(F.avg(F.col("value").cast("double")).alias("m"))
        .agg(F.sum("m"))
        .first()[0]
    )
    assert abs(row["peak"] + row["valley"] - means) <= 0.011
