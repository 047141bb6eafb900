"""Growth, ranks and report panels on made-up monthly and yearly rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from apotheca.operators import reports, trends
from apotheca.operators.enrich import enrich_daily
from tests.rows import upload_row, uploads_df


def _published_months(spark, totals):
    """One made-up day per month with the given totals, for outlet 1, from January 2019."""
    rows = []
    for i, t in enumerate(totals):
        year, month = 2019 + i // 12, i % 12 + 1
        rows.append(
            upload_row(
                datum=f"{month}/1/{year}",
                measures=(t, 0, 0, 0, 0, 0, 0, 0),
                year=str(year),
                month=str(month),
                upload_id=i,
            )
        )
    return enrich_daily(uploads_df(spark, rows))


def _growth(spark, totals):
    monthly = trends.monthly_summary(_published_months(spark, totals))
    rows = trends.mom_trends(monthly).orderBy("year", "month").collect()
    return [(r.mom_growth_pct, r.mom_trend) for r in rows]


def test_mom_boundaries(spark):
    assert _growth(spark, [100, 110]) == [(None, "Stable"), (10.0, "Strong Growth")]
    assert _growth(spark, [100, 100])[1] == (0.0, "Stable")
    assert _growth(spark, [0, 5])[1] == (None, "Stable")
    assert _growth(spark, [100000, 99999])[1][1] == "Stable"


def test_declining_months_flat_grows_and_first_dropped(spark):
    published = _published_months(spark, [100, 100, 90])
    rows = trends.declining_months(published).orderBy("month").collect()
    assert [(r.month, r.trend, r.mom_growth_pct) for r in rows] == [(2, "Growing", 0.0), (3, "Declining", -10.0)]


def test_quarter_ranks_tie_and_leave_gap(spark):
    df = spark.createDataFrame(
        [(2019, "Q1", 10.0), (2019, "Q2", 10.0), (2019, "Q3", 5.0), (2019, "Q4", 1.0)],
        "year int, quarter string, total_daily_sales double",
    )
    rows = trends.quarterly_rank(df).orderBy("quarter").collect()
    assert [r["rank"] for r in rows] == [1, 1, 3, 4]


def test_year_filter(spark):
    df = spark.createDataFrame([(2018, 1.0), (2019, 2.0)], "year int, v double")
    assert reports.year_filter(df, None).count() == 2
    assert reports.year_filter(df, []).count() == 0
    assert [r.year for r in reports.year_filter(df, [2019]).collect()] == [2019]
    no_year = spark.createDataFrame([("a",)], "x string")
    assert reports.year_filter(no_year, [2019]).count() == 1


def test_trend_filter_ignores_case(spark):
    df = spark.createDataFrame([("Declining",), ("Growing",), ("DECLINING",)], "trend string")
    assert reports.trend_filter(df, "declining").count() == 2
    assert reports.trend_filter(df, "DECLINING").count() == 2
    assert reports.trend_filter(df, "flat").count() == 0


def test_picks_break_ties_early(spark):
    yoy = spark.createDataFrame(
        [(2019, 10.0, None, None), (2020, 10.0, 10.0, 0.0)],
        "year int, annual_sales double, prev_year double, yoy_growth_pct double",
    )
    assert reports.peak_year(yoy).collect()[0].year == 2019
    assert reports.best_growth(yoy).collect()[0].best_growth_pct == 0.0
    empty = yoy.where(F.lit(False))
    assert reports.peak_year(empty).count() == 0
    assert reports.best_growth(empty).collect()[0].best_growth_pct is None


def test_annual_rank_matches_a_plain_rank(spark):
    from pyspark.sql import Window

    # Made-up yearly sales with ties, nulls and many outlets, spread over several range partitions.
    rows = [(o, y, None if (o * (y or 3)) % 17 == 0 else float((o * 7 + (y or 3)) % 23)) for o in range(1, 120) for y in (2019, 2020, None)]
    df = spark.createDataFrame(rows, "outlet_id bigint, year int, annual_sales double").repartition(7)
    plain = Window.partitionBy("year").orderBy(F.col("annual_sales").desc_nulls_last())
    expected = sorted(
        (r.outlet_id, r.year or 0, r["rank"])
        for r in df.select("outlet_id", "year", F.rank().over(plain).alias("rank")).collect()
    )
    # Keep every range partition, so ranks must combine across partitions through the offsets.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        actual = sorted((r.outlet_id, r.year or 0, r["rank"]) for r in trends.annual_rank(df).collect())
    finally:
        spark.conf.set(key, before)
    assert actual == expected


def test_class_mix_shift_compares_with_the_previous_year_row(spark):
    from apotheca.operators import portfolio

    # Made-up published days: 2019 and 2021 only (2020 missing), plus a day with no typed year.
    rows = [
        upload_row(datum="1/2/2019", measures=(3, 1, 0, 0, 0, 0, 0, 0), year="2019", month="1", upload_id=1),
        upload_row(datum="1/2/2021", measures=(1, 1, 0, 0, 0, 0, 0, 2), year="2021", month="1", upload_id=2),
        upload_row(datum="1/3/2021", measures=(None, 0, 0, 0, 0, 0, 0, 0), year="2021", month="1", upload_id=3),
        upload_row(datum="1/4/2021", measures=(9, 9, 9, 9, 9, 9, 9, 9), year="bad", month="1", upload_id=4),
    ]
    published = enrich_daily(uploads_df(spark, rows))
    out = {
        (r.year, r.class_code): (r.units, r.share_pct, r.prev_share_pct, r.share_change_pts)
        for r in portfolio.class_mix_shift(published).collect()
    }
    assert out[(2019, "M01AB")] == (3.0, 75.0, None, None)
    assert out[(2021, "M01AB")] == (1.0, 25.0, 75.0, -50.0)
    assert out[(2021, "R06")] == (2.0, 50.0, 0.0, 50.0)
    assert {y for y, _ in out} == {2019, 2021}
