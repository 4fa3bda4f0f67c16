"""Load-and-validate steps: exact-repeat removal, rule-based quarantine and clean writes.

Each raw table is classified in one grouped pass: rows are grouped on all
columns (exact repeats collapse to one row with a ``copies`` count, NULL equal
to NULL), keys whose distinct rows disagree are flagged, and the first failed
rule is recorded. The classified rows are written once to a staging table;
the clean and quarantine tables and the counts are read from it, so the raw
input is scanned only once per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.store import write_table


def first_failed_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition (a 'bad row' test) holds, else NULL."""
    out = F.lit(None).cast("string")
    for name, bad in reversed(list(rules)):
        out = F.when(F.coalesce(bad, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def classify(df: DataFrame, rules: Sequence[tuple[str, Column]], key: Sequence[str] = (),
             dedupe: bool = True, conflict_rule: str = "conflicting_key") -> DataFrame:
    """Rows with ``copies`` (how many raw rows they stand for) and ``rule`` (NULL when clean).

    With ``dedupe`` exact repeats collapse into one row; otherwise every raw row
    is kept with ``copies`` = 1. With ``key``, a key that appears on more than
    one (distinct) row fails ``conflict_rule`` on all of them.
    """
    cols = df.columns
    if dedupe:
        rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    else:
        rows = df.withColumn("copies", F.lit(1).cast("bigint"))
    all_rules = list(rules)
    if key:
        k = list(key)
        has_key = F.lit(True)
        for c in k:
            has_key = has_key & F.col(c).isNotNull()
        per_key = rows.where(has_key).groupBy(*k).agg(F.count(F.lit(1)).alias("__versions"))
        rows = rows.join(per_key, k, "left")
        all_rules.append((conflict_rule, F.col("__versions") > 1))
    out = rows.withColumn("rule", first_failed_rule(all_rules))
    return out.select(*cols, "copies", "rule")


def write_classified(spark: SparkSession, job: str, table: str, classified: DataFrame) -> DataFrame:
    """Write clean rows and quarantined rows (with table and rule) and return the table's counts."""
    staged = write_table(classified, spark, job, f"_staging/{table}")
    data_cols = [c for c in staged.columns if c not in ("copies", "rule")]
    write_table(staged.where(F.col("rule").isNull()).select(*data_cols), spark, job, f"clean/{table}")
    write_table(
        staged.where(F.col("rule").isNotNull()).select(
            F.lit(table).alias("table_name"), "rule", *data_cols),
        spark, job, f"quarantine/{table}",
    )
    return staged.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicates_dropped"),
        F.count_if(F.col("rule").isNotNull()).cast("bigint").alias("rows_quarantined"),
        F.count_if(F.col("rule").isNull()).cast("bigint").alias("rows_written"),
    ).select(F.lit(table).alias("table_name"), "rows_read", "duplicates_dropped", "rows_quarantined",
             "rows_written")
