"""Sales for every combination of year, quarter, town and therapy group, subtotals included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apotheca.config import PHARMACY, PortfolioConfig

DIMENSIONS = ("year", "quarter", "town", "therapy")


def sales_cube(published: DataFrame, outlets: DataFrame, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """One row per grouping and combination of its values; ``grouped_by`` names the grouping's columns.

    The rows are first summed per outlet and quarter, so the sixteen groupings are built from
    a few dozen rows an outlet, not from its days. A published outlet has each day once, so
    days can be counted by rows; each counts once per therapy group.
    """
    sums = [F.sum(g.daily_total).alias(g.daily_total) for g in config.groups]
    quarters = published.groupBy("outlet_id", "year", "quarter").agg(F.count("*").alias("days"), *sums)
    entries = F.array(*[F.struct(F.lit(g.label).alias("therapy"), F.col(g.daily_total).alias("total")) for g in config.groups])
    entered = quarters.join(outlets.select("outlet_id", "town"), "outlet_id", "left").select("outlet_id", "year", "quarter", "town", "days", F.inline(entries))
    left_out = {name: F.grouping(name) == 1 for name in DIMENSIONS}
    cube = entered.cube(*DIMENSIONS).agg(
        F.concat_ws(",", *[F.when(~out, name) for name, out in left_out.items()]).alias("grouped_by"),
        F.round(F.sum("total"), 2).alias("sales"),
        F.count_distinct("outlet_id").alias("outlets"),
        (F.sum("days") / F.when(left_out["therapy"], len(config.groups)).otherwise(1)).cast("long").alias("outlet_days"),
    )
    # without any rows, the grouping by nothing would still give one
    return cube.where("outlets > 0").select("grouped_by", *DIMENSIONS, "sales", "outlets", "outlet_days")


# Reference SQL (DuckDB): the cube from ``published_daily`` and ``outlets``.
SALES_CUBE_SELECT = """
entries AS (
    SELECT p.outlet_id, p.sale_date, p.year, p.quarter, o.town, t.therapy,
           CASE t.therapy WHEN 'Anti-Inflammatory' THEN anti_inflammatory_total WHEN 'Analgesics' THEN analgesics_total
                          WHEN 'CNS Drugs' THEN cns_drugs_total ELSE respiratory_total END AS total
    FROM published_daily p LEFT JOIN outlets o USING (outlet_id),
         (VALUES ('Anti-Inflammatory'), ('Analgesics'), ('CNS Drugs'), ('Respiratory')) AS t(therapy)
)
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(quarter) = 0 THEN 'quarter' END,
                 CASE WHEN grouping(town) = 0 THEN 'town' END, CASE WHEN grouping(therapy) = 0 THEN 'therapy' END) AS grouped_by,
       year, quarter, town, therapy, round(sum(total), 2) AS sales,
       count(DISTINCT outlet_id) AS outlets, count(DISTINCT (outlet_id, sale_date)) AS outlet_days
FROM entries GROUP BY CUBE (year, quarter, town, therapy) HAVING count(*) > 0"""
