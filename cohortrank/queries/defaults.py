"""Default inputs and outputs shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from cohortrank.plans.players import player_careers
from cohortrank.sources.tables import read_records
from cohortrank.storage.workspace import new_folder_path


def read_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the players DataFrame from a data directory using the main rules."""
    return player_careers(read_records(spark, data_dir))


def new_report_path(spark: SparkSession) -> str:
    """Return a new default output path for the candidate report."""
    return f"{new_folder_path(spark, 'report')}/candidates.csv"
