"""Find daily figures typed ten times too high.

The quality checks notice negative, zero and repeated days. A slipped decimal point passes
them, yet moves a month's sales and its growth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apotheca.config import PHARMACY, PortfolioConfig
from apotheca.functions.calendar import parse_us_date
from apotheca.operators.joins import join_summary, materialize

SMALLEST_UNIT = 0.25  # packs are sold in quarters
LEAST_GAIN = 10.0  # how much better a tenth must fit, in squared standard deviations
LEAST_SPREAD = 0.15
LEAST_CELLS = 5  # a month with fewer is judged by the outlet's whole history


def slipped_decimals(current: DataFrame, config: PortfolioConfig = PHARMACY) -> DataFrame:
    """Cells of current rows that are taken for ten times too high, each once.

    A cell is taken for slipped if a tenth of it is a possible figure, and fits the outlet's
    sales of that class in that month much better than the cell itself. Sales are counts, so
    their square roots are compared: these spread alike at every level. Medians give level and
    spread, so the slips themselves hardly move them. Rows without a date are left out.

    Levels have one row per outlet and month, and are joined to the rows. Figures come in
    quarters, so the medians hold few different values however many rows an outlet has.
    """
    measures = config.measures
    month = F.trunc("sale_date", "month").alias("in_month")
    dated = current.select("outlet_id", "source_file", parse_us_date("datum").alias("sale_date"), *measures)
    dated = materialize(dated.where("sale_date is not null").select("*", month), "dated_cells")
    root = {m: F.sqrt(F.greatest(F.col(m), F.lit(0.0))) for m in measures}
    known = {m: F.when(F.col(m).isNotNull(), root[m]) for m in measures}

    overall = dated.groupBy("outlet_id").agg(*[F.median(known[m]).alias(f"{m}_overall") for m in measures])
    monthly = dated.groupBy("outlet_id", "in_month").agg(
        *[F.when(F.count(m) >= LEAST_CELLS, F.median(known[m])).alias(f"{m}_level") for m in measures]
    )
    levels = monthly.join(overall, "outlet_id").select(
        "outlet_id", "in_month", *[F.coalesce(f"{m}_level", f"{m}_overall").alias(f"{m}_level") for m in measures]
    )
    levelled = join_summary(dated, levels, ["outlet_id", "in_month"])
    off = {m: F.abs(known[m] - F.col(f"{m}_level")) for m in measures}
    # 1.4826 medians of the distance from the middle make a standard deviation
    spreads = levelled.groupBy("outlet_id").agg(*[(F.median(off[m]) * 1.4826).alias(f"{m}_spread") for m in measures])
    cells = F.array(*[
        F.struct(F.lit(m.upper()).alias("class_code"), F.col(m).alias("units"), F.col(f"{m}_level").alias("level"),
                 F.greatest(f"{m}_spread", F.lit(LEAST_SPREAD)).alias("spread"))
        for m in measures
    ])
    possible = F.filter(cells, lambda c: (c["units"] > 0) & (c["units"] % (10 * SMALLEST_UNIT) == 0))
    judged = join_summary(levelled, spreads, ["outlet_id"]).select("outlet_id", "source_file", "sale_date", F.inline(possible))
    gain = F.pow(F.sqrt("units") - F.col("level"), 2) - F.pow(F.sqrt(F.col("units") / 10) - F.col("level"), 2)
    slipped = judged.where(gain > LEAST_GAIN * F.pow("spread", 2))
    return slipped.select("outlet_id", "source_file", "sale_date", "class_code", "units").distinct()
