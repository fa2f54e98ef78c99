"""Ingestion of landed CSV files into a persistent raw history table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, to_date

from forecourt.operators.picks import collect_distinct_dates
from forecourt.operators.skew import skew_safe_join
from forecourt.schemas import DATE, LONG, RAW_LISTING_SCHEMA, extend_schema
from forecourt.sources.csv_batches import records_of
from forecourt.streaming.base import StreamJob


class FileIngestionJob(StreamJob):
    """Appends each file's records to `history` exactly once, even if the file arrives late or is redelivered."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        history_schema = extend_schema(
            RAW_LISTING_SCHEMA, file_id=LONG, landed_date=DATE, record_no=LONG
        )
        self.history = self._log_table("history", history_schema, "landed_date")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "file_id", to_date("landed_at").alias("landed_date"), "content"
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        if self.history.exists():
            existing_df = self.history.read(
                collect_distinct_dates(batch_df, "landed_date")
            )
            batch_df = skew_safe_join(
                batch_df,
                existing_df.where(_is_first_record()),
                ["file_id"],
                "left_anti",
            )
        self.history.append(records_of(batch_df), label)

    def result(self) -> DataFrame:
        """Return the number of non-empty files, records and distinct links per landing date."""
        return (
            self.history.read()
            .groupBy("landed_date")
            .agg(
                count_if(_is_first_record()).alias("files"),
                count("*").alias("records"),
                count_distinct("link").alias("links"),
            )
        )


def _is_first_record() -> Column:
    return col("record_no") == 1
