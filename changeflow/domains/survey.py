"""Survey export responses: metadata lifted to typed columns, answers to long rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.json import kind

# Keys of a response's values that describe the response rather than answer a question.
METADATA_KEYS = ["startDate", "endDate", "status", "progress", "duration", "finished", "recordedDate",
                 "_recordId", "distributionChannel", "userLanguage"]
TEXT_SUFFIX = "_TEXT"


def values_map(col: str = "response_values") -> Column:
    return F.try_variant_get(F.try_parse_json(col), "$", "map<string,variant>")


def response_key(values: Column) -> Column:
    return F.coalesce(F.col("response_id"), F.try_variant_get(F.element_at(values, F.lit("_recordId")), "$", "string"))


def metadata_columns(values: Column) -> list[Column]:
    """Response metadata as typed columns."""
    def g(k, t):
        return F.try_variant_get(F.element_at(values, F.lit(k)), "$", t)
    return [
        F.try_to_timestamp(g("startDate", "string")).alias("start_date"),
        F.try_to_timestamp(g("endDate", "string")).alias("end_date"),
        g("status", "int").alias("status"), g("progress", "int").alias("progress"),
        g("duration", "bigint").alias("duration_seconds"), g("finished", "boolean").alias("finished"),
        F.try_to_timestamp(g("recordedDate", "string")).alias("recorded_date"),
        g("distributionChannel", "string").alias("distribution_channel"),
        g("userLanguage", "string").alias("user_language"),
    ]


def answer_parts(key: Column, value: Column) -> tuple[Column, Column, Column]:
    """(question, choice_id, text_entry) of one answer entry."""
    is_text = key.endswith(TEXT_SUFFIX)
    question = F.when(is_text, F.regexp_replace(key, TEXT_SUFFIX + "$", "")).otherwise(key)
    k = kind(value)
    choice = (F.when(is_text, F.lit(None))
              .when(k == "NUMBER", F.try_variant_get(value, "$", "string"))
              .when(k == "STRING", F.try_variant_get(value, "$", "string"))
              .when(k == "ARRAY", F.array_join(F.try_variant_get(value, "$", "array<string>"), ","))
              .when(k == "OBJECT", F.try_variant_get(value, "$.choice_id", "string")))
    text = (F.when(is_text, F.try_variant_get(value, "$", "string"))
            .when(k == "OBJECT", F.try_variant_get(value, "$.text_entry", "string")))
    return question, choice, text


def answers(responses: DataFrame) -> DataFrame:
    """One row per (survey_id, response_key, question) from distinct response rows."""
    vals = values_map()
    labels = F.try_variant_get(F.try_parse_json("labels"), "$", "map<string,string>")
    entries = (responses.distinct()
               .select("survey_id", response_key(vals).alias("response_key"), labels.alias("_labels"),
                       F.explode(F.map_filter(vals, lambda k, v: ~k.isin(*METADATA_KEYS))).alias("_answer_key", "_v")))
    question, choice, text = answer_parts(F.col("_answer_key"), F.col("_v"))
    parts = entries.select("survey_id", "response_key", question.alias("question"), choice.alias("choice_id"),
                           F.when(~F.col("_answer_key").endswith(TEXT_SUFFIX),
                                  F.element_at("_labels", F.col("_answer_key"))).alias("choice_text"),
                           text.alias("text_entry"))
    return parts.groupBy("survey_id", "response_key", "question").agg(
        F.max("choice_id").alias("choice_id"), F.max("choice_text").alias("choice_text"),
        F.max("text_entry").alias("text_entry"))


def rollup(ans: DataFrame) -> DataFrame:
    """Per question: count and percentage per choice, other-text answers, and numeric statistics. An answer
    that lists a choice twice counts once for it."""
    q = ["survey_id", "question"]
    answered = ans.groupBy(*q).agg(F.count_distinct("response_key").alias("_answered"))
    listed = F.split("choice_id", ",")
    marked = F.transform(listed, lambda c, i: F.struct(c.alias("choice_id"), (F.array_position(listed, c) == i + 1).alias("first")))
    choices = ans.select(*q, F.explode(marked).alias("c")).select(*q, "c.*")
    numeric = choices.select(*q, F.col("choice_id").try_cast("double").alias("_x")).where(F.col("_x").isNotNull())
    stats = numeric.groupBy(*q).agg(F.min("_x").alias("min"), F.max("_x").alias("max"), F.avg("_x").alias("mean"),
                                    F.median("_x").alias("median"))
    per_choice = choices.groupBy(*q, "choice_id").agg(
        F.count_if("first").alias("count")).withColumn("other_text", F.array().cast("array<string>"))
    texts = ans.groupBy(*q).agg(
        F.count_if(F.col("choice_id").isNull()).alias("count"),
        F.array_sort(F.collect_list(F.when(F.col("text_entry") != "", F.col("text_entry")))).alias("other_text"))
    per_text = texts.where(F.size("other_text") > 0).withColumn("choice_id", F.lit(None).cast("string"))
    rows = per_choice.unionByName(per_text)
    return (rows.join(answered, q).join(stats, q, "left")
            .select(*q, "choice_id", F.col("count").cast("bigint"),
                    (F.lit(100.0) * F.col("count") / F.col("_answered")).alias("percentage"), "other_text",
                    "min", "max", "mean", "median"))
