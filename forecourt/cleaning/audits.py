"""Data quality reports on rejected rows, and pre-merge checks for batches and files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    octet_length,
    split,
    struct,
    when,
)

from forecourt.cleaning.listings import (
    RULES,
    fails_rule,
    is_valid,
    typed_listings,
    get_valid_listings,
)
from forecourt.functions.records import fingerprint
from forecourt.operators.counts import count_distinct_by_group
from forecourt.operators.picks import deduplicate
from forecourt.schemas import CAR_COLUMNS
from forecourt.sources.csv_batches import SMALLEST_BATCH_BYTES, records_of


def _failed_rules() -> Column:
    return concat_ws(",", *(when(fails_rule(rule), rule) for rule in RULES)).alias(
        "failed_rules"
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the distinct raw rows that fail validation, with their original values and all `failed_rules`."""
    typed = typed_listings(raw.withColumn("as_crawled", struct(*raw.columns)))
    return deduplicate(
        typed.where(~is_valid()).select("as_crawled.*", _failed_rules()), ["row_id"]
    )


def build_rejection_report(raw: DataFrame) -> DataFrame:
    """For each batch and rule, count failing rows, rows that fail this rule first, and total rows in the batch."""
    validated = typed_listings(raw).select("batch_date", "row_id", _failed_rules())
    failure_counts = count_distinct_by_group(
        validated, ["batch_date", "failed_rules"], ["row_id"]
    )
    return (
        failure_counts.withColumn("faults", split("failed_rules", ","))
        .withColumn("rule_name", explode(lit(list(RULES))))
        .groupBy("batch_date", "rule_name")
        .agg(
            expr("sum(IF(array_contains(faults, rule_name), count, 0)) AS failed"),
            expr("sum(IF(faults[0] = rule_name, count, 0)) AS first_failed"),
            expr("sum(count) AS batch_rows"),
        )
    )


def find_key_conflicts(raw: DataFrame) -> DataFrame:
    """Find links with multiple valid rows in a batch. If `variants` is 1, the rows are interchangeable."""
    return (
        get_valid_listings(raw)
        .groupBy("batch_date", "link", "price", fingerprint(*CAR_COLUMNS))
        .agg(count_distinct("row_id").alias("rows"))
        .groupBy("batch_date", "link")
        .agg(
            F.sum("rows").alias("valid_rows"),
            count("*").alias("variants"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where("valid_rows > 1")
    )


def audit_landed_files(files: DataFrame) -> DataFrame:
    """Report each landed file's size, raw and clean row counts, and whether it is merged or why it is skipped."""
    eligible_files = files.where(
        octet_length("content") >= SMALLEST_BATCH_BYTES
    ).select("file_id", "content")
    row_counts = (
        typed_listings(records_of(eligible_files))
        .groupBy("file_id")
        .agg(
            F.max("record_no").alias("raw_rows"),
            count_distinct(when(is_valid(), col("link"))).alias("clean_rows"),
        )
    )
    merge_status = expr(f"""CASE WHEN size_bytes IS NULL THEN 'missing'
                 WHEN size_bytes < {SMALLEST_BATCH_BYTES} THEN 'too_small'
                 WHEN raw_rows = 0 THEN 'no_rows'
                 WHEN clean_rows = 0 THEN 'no_clean_rows'
                 ELSE 'merge' END""")
    file_sizes = files.selectExpr(
        "file_id", "bigint(octet_length(content)) AS size_bytes"
    ).distinct()
    file_stats = file_sizes.join(row_counts, "file_id", "left").fillna(
        0, subset=["raw_rows", "clean_rows"]
    )
    return file_stats.withColumn("verdict", merge_status)
