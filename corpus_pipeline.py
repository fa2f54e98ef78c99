"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a session, the previous stage's output and the input table directory. Every stage except the last
returns unmodified input rows and preserves all columns, regardless of name. Null text is treated as empty, null ids
and sources are treated as ordinary values, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import queries
from forecourt.llm.exact_dedup import drop_exact_duplicates
from forecourt.llm.mixing import DataMix
from forecourt.llm.quality import drop_low_quality
from forecourt.llm.simhash import drop_near_duplicates
from forecourt.llm.staging import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and boilerplate documents. The line model is trained on labelled documents in `sf_dir`."""
    return drop_low_quality(docs, queries.line_model(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Keep the longest text, breaking ties by lowest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash distance and keep the row with the lowest id in each cluster."""
    return drop_near_duplicates(docs, queries.SIMHASH)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to approximate each source's target. Upsampled copies keep their id."""
    return DataMix(docs, queries.MIX_CONFIG).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every document, including upsampled copies, into training sequences."""
    return queries.build_packing_report(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to Parquet and reading it back."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
