"""Records delivered as text, converted to declared types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text is checked against these first: Spark's own casts also take "1.5" for a whole number and "2d" for a fraction.
WHOLE = r"^[+-]?[0-9]+$"
NUMBER = r"^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$"
MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
BLANKS = r"^\s+|\s+$"


def converted(text: Column, kind: T.DataType) -> Column:
    """The value of a text, null if it is none of that type. White space around a value is ignored, but part of a string."""
    if isinstance(kind, T.StringType):
        return text
    bare = F.regexp_replace(text, BLANKS, "")
    if isinstance(kind, (T.LongType, T.IntegerType)):
        return F.when(bare.rlike(WHOLE), bare.try_cast(kind))
    if isinstance(kind, T.DoubleType):
        return F.when(bare.rlike(NUMBER), bare.try_cast(kind))
    if isinstance(kind, T.TimestampType):
        zoned = F.when(bare.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$"), bare).otherwise(F.concat(bare, F.lit("Z")))
        return F.when(bare.rlike(MOMENT), zoned.try_cast(kind))
    raise TypeError(f"no conversion from text to {kind.simpleString()}")


def convert_records(records: DataFrame, schema: T.StructType) -> DataFrame:
    """`records`, whose columns are all text, with a column for each field of `schema` and `failures`.

    `failures` is an array of (column_name, text) for the values that do not convert.
    Nulls stay null, times without a zone are in UTC. Missing and extra columns fail at
    once, by name. A repeated record counts once.
    """
    missing, extra = set(schema.names) - set(records.columns), set(records.columns) - set(schema.names)
    if missing or extra:
        raise ValueError(f"missing columns: {sorted(missing)}; extra columns: {sorted(extra)}")
    texts = records.select([F.col(f"`{f.name}`").cast("string").alias(f.name) for f in schema])
    values = {f.name: converted(F.col(f"`{f.name}`"), f.dataType) for f in schema}
    failed = [
        F.when(F.col(f"`{name}`").isNotNull() & value.isNull(), F.struct(F.lit(name).alias("column_name"), F.col(f"`{name}`").alias("text")))
        for name, value in values.items()
    ]
    typed = texts.select(*[v.alias(name) for name, v in values.items()], F.array_compact(F.array(*failed)).alias("failures"))
    return typed.dropDuplicates()


FAILURES = T.ArrayType(T.StructType([T.StructField("column_name", T.StringType()), T.StructField("text", T.StringType())]))


def import_records(records: DataFrame, schema: T.StructType, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The records that convert, and those set aside with their `failures`.

    One pass over the input writes both to the table `out_dir`/records, partitioned by `converts`.
    """
    path = f"{out_dir}/records"
    typed = convert_records(records, schema).withColumn("converts", F.size("failures") == 0)
    typed.write.mode("overwrite").partitionBy("converts").parquet(path)
    stored = T.StructType([*schema.fields, T.StructField("failures", FAILURES), T.StructField("converts", T.BooleanType())])
    table = records.sparkSession.read.schema(stored).parquet(path)
    return table.where("converts").select(*schema.names), table.where("not converts").drop("converts")
