"""DICOMweb jobs: study, series and instance tables from DICOM JSON, inherited ids and dates,
and weighted read shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.domains import dicom
from changeflow.operators.relate import inherit_from_parent
from changeflow.sources.landed import read_table
from changeflow.sources.shards import shard_by_weight
from changeflow.sources.tables import stored


def _level(spark, root, level):
    rows = read_table(spark, root, "dicom_metadata").where(F.col("level") == level)
    return rows.select("fetch_id", "fetched_at", F.try_parse_json("body").alias("v"))


def _latest(df: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Latest fetch per key; rows without the key are dropped."""
    winner = F.max_by(F.struct(*cols), F.struct("fetched_at", "fetch_id"))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(winner.alias("w")).select(key, "w.*")


def dicom_studies(spark: SparkSession, root: str) -> DataFrame:
    """Typed study table, written: first values, every modality, preferred person-name form."""
    return stored(_studies(spark, root), "dicom-studies")


def _studies(spark: SparkSession, root: str) -> DataFrame:
    v = F.col("v")
    t = dicom.STUDY_TAGS
    rows = _level(spark, root, "study").select(
        "fetch_id", "fetched_at",
        dicom.first_text(v, t["study_instance_uid"]).alias("study_instance_uid"),
        dicom.first_text(v, t["patient_id"]).alias("patient_id"),
        dicom.person_name(v, t["patient_name"]).alias("patient_name"),
        dicom.first_text(v, t["study_date"]).alias("study_date"),
        dicom.first_text(v, t["study_time"]).alias("study_time"),
        dicom.first_text(v, t["accession_number"]).alias("accession_number"),
        dicom.first_text(v, t["study_description"]).alias("study_description"),
        dicom.all_text(v, t["modalities_in_study"]).alias("modalities_in_study"),
        dicom.integer(v, t["number_of_series"]).alias("number_of_series"),
        dicom.integer(v, t["number_of_instances"]).alias("number_of_instances"),
    )
    cols = ["patient_id", "patient_name", "study_date", "study_time", "accession_number", "study_description",
            "modalities_in_study", "number_of_series", "number_of_instances"]
    return _latest(rows, "study_instance_uid", cols)


def dicom_series(spark: SparkSession, root: str) -> DataFrame:
    """Typed series table; the study date comes from the parent study."""
    v = F.col("v")
    t = dicom.SERIES_TAGS
    rows = _level(spark, root, "series").select(
        "fetch_id", "fetched_at",
        *[dicom.first_text(v, t[c]).alias(c) for c in ["series_instance_uid", "study_instance_uid", "modality",
                                                        "series_description", "body_part_examined", "series_date"]],
        dicom.integer(v, t["series_number"]).alias("series_number"),
    )
    series = _latest(rows, "series_instance_uid", ["study_instance_uid", "modality", "series_description",
                                                   "body_part_examined", "series_date", "series_number"])
    studies = _studies(spark, root).select("study_instance_uid", "study_date")
    return series.join(studies, "study_instance_uid", "left").select(
        "series_instance_uid", "study_instance_uid", "study_date", "modality", "series_description",
        "body_part_examined", "series_date", "series_number")


def dicom_instances(spark: SparkSession, root: str) -> DataFrame:
    """Typed instance table; missing study ids and dates are filled from the series and study."""
    v = F.col("v")
    t = dicom.INSTANCE_TAGS
    rows = _level(spark, root, "instance").select(
        "fetch_id", "fetched_at",
        *[dicom.first_text(v, t[c]).alias(c) for c in ["sop_instance_uid", "series_instance_uid", "sop_class_uid",
                                                        "study_instance_uid", "content_date"]],
        dicom.integer(v, t["instance_number"]).alias("instance_number"),
    )
    inst = _latest(rows, "sop_instance_uid", ["series_instance_uid", "sop_class_uid", "study_instance_uid",
                                              "content_date", "instance_number"])
    series = dicom_series(spark, root).select("series_instance_uid", "study_instance_uid")
    with_study = inherit_from_parent(inst, series, "series_instance_uid", ["study_instance_uid"])
    studies = _studies(spark, root).select(F.col("study_instance_uid").alias("_suid"), "study_date")
    dated = with_study.join(studies, with_study["study_instance_uid"] == studies["_suid"], "left").drop("_suid")
    filled = dated.withColumn("content_date", F.coalesce(F.nullif("content_date", F.lit("")), "study_date"))
    return filled.select("sop_instance_uid", "series_instance_uid", "study_instance_uid", "sop_class_uid",
                         "instance_number", "study_date", "content_date")


def dicom_study_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Studies spread over read shards of similar total weight (instance count, at least 1)."""
    studies = _studies(spark, root).select("study_instance_uid")
    counts = (dicom_instances(spark, root).groupBy("study_instance_uid")
              .agg(F.count_distinct("sop_instance_uid").alias("_n")))
    weighted = studies.join(counts, "study_instance_uid", "left").select(
        "study_instance_uid", F.coalesce("_n", F.lit(1)).cast("bigint").alias("weight"))
    return shard_by_weight(weighted, "study_instance_uid", "weight", shards)
