"""Command-line helpers shared by the jobs."""

import argparse
import logging
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from forecourt.sources.database import Database

# Recording the call site of every expression slows down planning. All other settings are left to spark-submit.
_SESSION_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}

_OPTIONS = {
    "--lake": {"required": True, "help": "folder in which the jobs keep their tables"},
    "--inputs": {
        "required": True,
        "help": "folder of input tables, named <table>.parquet",
    },
    "--run": {
        "help": "name of this run; repeating a name resumes that run (default: today's UTC date)"
    },
    "--jdbc-url": {
        "help": "database for the marts (default: the setting spark.forecourt.jdbc.url)"
    },
}


def build_parser(description: str, *options: str) -> argparse.ArgumentParser:
    """Build an argument parser with the given shared options."""
    parser = argparse.ArgumentParser(description=description)
    for option in options:
        parser.add_argument(option, **_OPTIONS[option])
    parser.set_defaults(run=datetime.now(UTC).date().isoformat())
    return parser


def start_session(job_name: str) -> SparkSession:
    """Enable the library's progress logging and get or create the job's Spark session."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    return (
        active_session
        or SparkSession.builder.appName(f"forecourt-{job_name}")
        .config(map=_SESSION_SETTINGS)
        .getOrCreate()
    )


def require_database(spark: SparkSession, url: str | None) -> Database:
    """Return the database specified on the command line or in the session config, or exit if there is none."""
    database = Database.from_session(spark, url)
    if database is None:
        raise SystemExit(
            "Name a database with --jdbc-url or the setting spark.forecourt.jdbc.url."
        )
    return database
