"""Which drug classes are bought together on one receipt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from apotheca.operators.dispense import normalized_code
from apotheca.operators.joins import materialize


def class_pair_affinity(lines: DataFrame, drug_classes: DataFrame) -> DataFrame:
    """Per pair of classes: receipts with either and with both, and the lift over chance.

    Lines without a receipt, a known class or a quantity above 0 don't count. A receipt is the
    set of its classes, one bit for each, so copies of a line change nothing and the feed is
    aggregated once. Few sets are left then, 255 at most for eight classes, and each pair is
    counted from them. More than 63 classes are refused.
    """
    codes = drug_classes.select(F.col("class_code").alias("code")).where("code is not null").distinct()
    numbered = codes.withColumn("at", F.row_number().over(Window.partitionBy().orderBy("code")) - 1)
    bit = F.when(F.col("at") < 63, F.expr("shiftleft(1L, at)")).otherwise(F.raise_error(F.lit("more than 63 drug classes")).cast("long"))
    classes = materialize(numbered.select("code", bit.alias("bit")), "class_bits")

    sold = lines.where("quantity > 0 and receipt_id is not null").select("receipt_id", normalized_code(F.col("class_code")).alias("code"))
    receipts = sold.join(classes, "code").groupBy("receipt_id").agg(F.bit_or("bit").alias("held"))
    sets = materialize(receipts.groupBy("held").agg(F.count("*").alias("n")), "receipt_classes")

    def holding(bits: Column) -> Column:
        matching = F.filter("_sets", lambda s: s["held"].bitwiseAND(bits) == bits)
        return F.aggregate(matching, F.lit(0).cast("long"), lambda total, s: total + s["n"])

    listed = classes.agg(F.array_sort(F.collect_list(F.struct("code", "bit"))).alias("all"))
    pairs = listed.select("all", F.explode("all").alias("a")).select("a", F.explode(F.filter("all", lambda b: b["code"] > F.col("a.code"))).alias("b"))
    counted = pairs.withColumn("_sets", sets.agg(F.collect_list(F.struct("held", "n"))).scalar()).select(
        F.col("a.code").alias("class_a"),
        F.col("b.code").alias("class_b"),
        holding(F.col("a.bit")).alias("receipts_a"),
        holding(F.col("b.bit")).alias("receipts_b"),
        holding(F.col("a.bit").bitwiseOR(F.col("b.bit"))).alias("receipts_both"),
        holding(F.lit(0).cast("long")).cast("double").alias("_n"),
    )
    chance = F.col("receipts_a").cast("double") * F.col("receipts_b")
    return counted.withColumn("lift", F.try_divide(F.col("receipts_both") * F.col("_n"), chance)).drop("_n")
