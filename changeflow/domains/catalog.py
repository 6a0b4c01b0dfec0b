"""Source catalogs from field descriptors: JSON property lists or OData EDMX service metadata to
a table of columns, Spark types and keys, with an ingestion type per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Descriptor type names of JSON property lists and EDMX, and the Spark type each maps to.
TYPE_MAP = {
    "string": "string", "enumeration": "string", "phone_number": "string", "text": "string",
    "number": "decimal(38,10)", "integer": "bigint", "bool": "boolean", "boolean": "boolean",
    "date": "date", "datetime": "timestamp", "object": "string", "array": "string",
    "Edm.String": "string", "Edm.Int32": "int", "Edm.Int64": "bigint", "Edm.Int16": "smallint",
    "Edm.Byte": "tinyint", "Edm.Decimal": "decimal(38,10)", "Edm.Double": "double", "Edm.Single": "float",
    "Edm.Boolean": "boolean", "Edm.DateTime": "timestamp", "Edm.DateTimeOffset": "timestamp",
    "Edm.Time": "string", "Edm.Binary": "binary", "Edm.Guid": "string",
}
# Column names that mark a table as incrementally readable (cdc) when present.
CURSOR_COLUMNS = ["updatedAt", "updated_at", "lastModifiedDateTime", "lastModifiedDate", "Modified_Time",
                  "hs_lastmodifieddate", "date_modified", "lastModifiedOn"]


def from_json_descriptors(df: DataFrame, table_col: str, body_col: str) -> DataFrame:
    """Rows ``(table, {fields: [{name, type, key?, nullable?}]})`` to one row per column."""
    fields = F.try_variant_get(F.try_parse_json(body_col), "$.fields", "array<variant>")
    f = df.select(F.col(table_col).alias("table_name"), F.explode(fields).alias("f"))
    return f.select("table_name",
                    F.try_variant_get("f", "$.name", "string").alias("column_name"),
                    F.try_variant_get("f", "$.type", "string").alias("source_type"),
                    F.coalesce(F.try_variant_get("f", "$.key", "boolean"), F.lit(False)).alias("is_key"),
                    F.coalesce(F.try_variant_get("f", "$.nullable", "boolean"), F.lit(True)).alias("nullable"))


def from_edmx(df: DataFrame, xml_col: str) -> DataFrame:
    """EDMX documents to one row per entity-type property, with keys from ``Key/PropertyRef``.
    Each ``EntityType`` element is cut out of the document and read with constant XPath queries."""
    fragments = df.select(F.explode(F.regexp_extract_all(
        xml_col, F.lit(r"(?s)(<(?:\w+:)?EntityType\b.*?</(?:\w+:)?EntityType>)"), 1)).alias("x"))

    def xp(expr: str) -> Column:
        return F.xpath("x", F.lit(expr))

    props = fragments.select(
        F.get(xp("/*/@Name"), 0).alias("table_name"),
        F.arrays_zip(xp("//*[local-name()='Property']/@Name").alias("n"),
                     xp("//*[local-name()='Property']/@Type").alias("t")).alias("p"),
        xp("//*[local-name()='Property']/@Name").alias("_names"),
        xp("//*[local-name()='Property'][@Nullable='false']/@Name").alias("required"),
        xp("//*[local-name()='Key']/*[local-name()='PropertyRef']/@Name").alias("keys"))
    rows = props.select("table_name", "keys", "required", F.explode("p").alias("p"))
    return rows.select("table_name", F.col("p.n").alias("column_name"), F.col("p.t").alias("source_type"),
                       F.array_contains("keys", F.col("p.n")).alias("is_key"),
                       (~F.array_contains("required", F.col("p.n"))).alias("nullable"))


def catalog(columns: DataFrame) -> DataFrame:
    """Columns with Spark types, plus per table its keys, cursor and ingestion type (cdc when a
    known cursor column exists, else snapshot). The type map is a small broadcast table."""
    spark = columns.sparkSession
    types = spark.createDataFrame(list(TYPE_MAP.items()), "source_type string, spark_type string")
    typed = columns.join(F.broadcast(types), "source_type", "left").withColumn(
        "spark_type", F.coalesce("spark_type", F.lit("string")))
    per_table = typed.groupBy("table_name").agg(
        F.sort_array(F.collect_list(F.when(F.col("is_key"), F.col("column_name")))).alias("primary_keys"),
        F.max_by(F.col("column_name"), F.when(F.col("column_name").isin(*CURSOR_COLUMNS),
                                              -F.array_position(F.array(*[F.lit(c) for c in CURSOR_COLUMNS]),
                                                                F.col("column_name")))).alias("cursor_field"))
    return (typed.join(per_table, "table_name")
            .withColumn("ingestion_type", F.when(F.col("cursor_field").isNotNull(), "cdc").otherwise("snapshot"))
            .select("table_name", "column_name", "source_type", "spark_type", "nullable", "is_key",
                    "primary_keys", "cursor_field", "ingestion_type"))
