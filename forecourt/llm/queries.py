"""Predefined report queries. Each runs one operator with production settings on a full table in a data directory.

Some queries have an equivalent DuckDB SQL file, which the tests use as a reference implementation.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from forecourt.llm.chat import (
    DEFAULT_TEMPLATE,
    format_chats,
    extract_masked_texts,
    messages_to_records,
)
from forecourt.llm.exact_dedup import find_exact_duplicates
from forecourt.llm.line_crf import LineCrf
from forecourt.llm.mixing import DataMix, MixConfig
from forecourt.llm.packing import pack
from forecourt.llm.paragraphs import remove_duplicate_paragraphs
from forecourt.llm.quality import assess_quality, fit_line_model
from forecourt.llm.repeats import remove_repeats
from forecourt.llm.simhash import SimHash, find_near_duplicates
from forecourt.llm.token_counts import count_tokens
from forecourt.llm.token_ids import tokenize_into_pieces
from forecourt.llm.toxicity import fit_toxicity_model
from forecourt.llm.vocabularies import get_tokenizer_path

SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 1024
TOXIC_FROM = 0.7
REPEAT_BYTES = 400
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
MIX_CONFIG = MixConfig(weights=(3, 1, 2), share=1.5, epochs=2)
SIMHASH = SimHash(shingle_words=3, max_distance=2)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    return build_packing_report(read_table(spark, data_dir))


def build_packing_report(docs: DataFrame) -> DataFrame:
    """Build the `packed_pieces` report for `docs`. Token ids are replaced by their checksum before the shuffle."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
        docs.count(),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag documents over the token limit."""
    counts = count_tokens(
        read_table(spark, data_dir), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def build_chat_report(messages: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-mask text parsed back from the formatted output."""

    def serialize_turn(turn: Column) -> Column:
        return concat(turn.role, lit("\n"), turn.text, lit("\n"))

    chats = format_chats(messages_to_records(messages)).withColumn(
        "turns", DEFAULT_TEMPLATE.parse(col("text"))
    )
    summary_cols = {
        "n_turns": size("turns").cast("bigint"),
        "turns_sha256": sha2(concat_ws("", transform("turns", serialize_turn)), 256),
        "formatted_chars": length("text").cast("bigint"),
    }
    spans = extract_masked_texts(chats.withColumns(summary_cols).drop("turns"))
    loss_text = concat_ws(
        "", sort_array(collect_list(struct("start", "masked"))).masked
    ).alias("loss")
    loss_exprs = "bigint(length(loss)) AS loss_chars", "sha2(loss, 256) AS loss_sha256"
    conversations = spans.groupBy("conv_id", *summary_cols).agg(loss_text)
    return conversations.selectExpr(
        "conv_id", "n_turns", "turns_sha256", *loss_exprs, "formatted_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, holding a third of the labels out of training."""
    docs = read_table(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the data mix uses from each document, with its source's size and target."""
    return DataMix(read_table(spark, data_dir), MIX_CONFIG).usage()


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in long repeated substrings and hash the remaining bytes."""
    removal_exprs = (
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
    )
    cleaned = remove_repeats(read_table(spark, data_dir), REPEAT_BYTES)
    return cleaned.selectExpr(
        "doc_id", "n_bytes", *removal_exprs, "sha2(kept, 256) AS kept_sha256"
    )


def line_model(spark: SparkSession, data_dir: str) -> LineCrf:
    """Train the line-labelling model on the quality labels in `data_dir`."""
    return fit_line_model(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, content ratio and keep/drop decision."""
    return assess_quality(
        read_table(spark, data_dir), line_model(spark, data_dir)
    ).drop("boilerplate_lines")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component of near-duplicates."""
    return find_near_duplicates(read_table(spark, data_dir), SIMHASH)


def deduplicated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that duplicate earlier ones, and report where the retained copies are."""
    return remove_duplicate_paragraphs(read_table(spark, data_dir))


def load_sql(name: str) -> str:
    """Load the DuckDB query `<name>.sql` from the package resources."""
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")
