"""Survey export jobs: answers, rollups, field names, offsets and duplicate removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.domains import survey
from changeflow.functions.text import snake_case
from changeflow.operators.incremental import scoped_cursors
from changeflow.operators.sets import distinct_records
from changeflow.sources.landed import read_table
from changeflow.sources.tables import stored


def _responses(spark, root):
    return read_table(spark, root, "survey_responses")


def survey_answers(spark: SparkSession, root: str) -> DataFrame:
    """One answer row per response and question, choice and text parts combined. The responses with
    their metadata as typed columns, and the newest recorded time of each survey, are written beside."""
    stored(survey_response_metadata(spark, root), "survey-responses")
    stored(survey_scoped_cursors(spark, root), "survey-cursors")
    return survey.answers(_responses(spark, root)).select(
        "survey_id", "response_key", "question", "choice_id", "choice_text", "text_entry")


def survey_response_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Distinct responses with their metadata as typed columns."""
    vals = survey.values_map()
    return _responses(spark, root).distinct().select(
        "survey_id", survey.response_key(vals).alias("response_key"), "recorded_at", *survey.metadata_columns(vals))


def survey_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per question: counts and percentages per choice, other text, and numeric statistics."""
    return survey.rollup(survey.answers(_responses(spark, root)))


def normalize_survey_fields(spark: SparkSession, root: str) -> DataFrame:
    """Snake-cased names of every top-level response field, with how many rows carry it."""
    keys = _responses(spark, root).select(F.explode(F.map_keys(survey.values_map())).alias("source_name"))
    return keys.groupBy("source_name").agg(F.count(F.lit(1)).alias("rows")).select(
        "source_name", snake_case(F.col("source_name")).alias("column_name"), "rows")


def distinct_survey_responses(spark: SparkSession, root: str) -> DataFrame:
    """Response rows with exact repeats removed."""
    return distinct_records(_responses(spark, root))


def survey_scoped_cursors(spark: SparkSession, root: str) -> DataFrame:
    """One saved offset per survey: distinct responses and the newest recorded time."""
    rows = _responses(spark, root).withColumn("_key", survey.response_key(survey.values_map()))
    return scoped_cursors(rows, "survey_id", "recorded_at", F.col("_key"))
