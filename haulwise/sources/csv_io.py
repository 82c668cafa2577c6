"""Semicolon CSV in Latin-1, the exchange format of spreadsheets and older
extracts, written and read back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LATIN1 = "ISO-8859-1"  # Spark's CSV reader rejects the alias 'latin1'
TS_WRITE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_ISO = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_DAY_FIRST = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}(:\d{2})?$"


def to_latin1_text(c) -> F.Column:
    """Replace characters outside Latin-1 with '?', so the text encodes losslessly."""
    return F.regexp_replace(c, "[^\\x{00}-\\x{FF}]", "?")


def write_csv(df: DataFrame, path: str, sep: str = ";", encoding: str = LATIN1, rows_per_file: int = 500_000) -> None:
    """Write ``df`` as CSV with a header, keeping surrounding spaces of texts.

    No file has more than ``rows_per_file`` rows, since each is read again by one task.
    """
    out = df.select(*[to_latin1_text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
                      else F.col(f.name) for f in df.schema.fields])
    (out.write.mode("overwrite").option("header", True).option("sep", sep).option("encoding", encoding)
     .option("maxRecordsPerFile", rows_per_file).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", TS_WRITE_FORMAT).csv(path))


def parse_day_first_or_iso(c) -> F.Column:
    """Timestamp text as ISO ('YYYY-MM-DD HH:MM:SS[.ffffff]') or day first ('DD/MM/YYYY HH:MM[:SS]')."""
    text = F.trim(c)
    iso = F.regexp_replace(text, "T", " ")
    with_secs = F.when(text.rlike(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"), F.concat(text, F.lit(":00"))).otherwise(text)
    return (F.when(text.rlike(_ISO), iso.try_cast("timestamp_ntz"))
            .when(text.rlike(_DAY_FIRST), F.to_timestamp_ntz(with_secs, F.lit("dd/MM/yyyy HH:mm:ss"))))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";", encoding: str = LATIN1,
             timestamp_columns: tuple[str, ...] = ()) -> DataFrame:
    """Read CSV with a header against a declared schema; empty text is null.

    Quoted texts may hold line breaks, so a file is read by one task; ``write_csv``
    bounds the files for that. Timestamp columns are read as text and parsed day-first or ISO, since
    both spellings occur in exported sheets.
    """
    raw_schema = T.StructType([T.StructField(f.name, T.StringType() if f.name in timestamp_columns else f.dataType,
                                             True) for f in schema.fields])
    df = (spark.read.schema(raw_schema).option("header", True).option("sep", sep).option("encoding", encoding)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("multiLine", True).option("mode", "FAILFAST").csv(path))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.name in timestamp_columns:
            c = parse_day_first_or_iso(c)
        elif isinstance(f.dataType, T.StringType):
            c = F.when(c != "", c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


CSV_COLUMNS = ["id", "company_id", "type", "status", "price", "day_of_week", "created_at"]
CSV_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("company_id", T.LongType()),
    T.StructField("type", T.IntegerType()), T.StructField("status", T.IntegerType()),
    T.StructField("price", T.LongType()), T.StructField("day_of_week", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType())])


def csv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write freights as semicolon Latin-1 CSV with a header and read them back with a schema.

    The export goes to a folder under the warehouse directory, replaced on
    every run.
    """
    from haulwise.sources.sinks import table_path
    from haulwise.sources.tables import Tables

    path = table_path(spark, "exports/freights_csv")
    write_csv(Tables(spark, base).freights.select(*CSV_COLUMNS), path)
    return read_csv(spark, path, CSV_SCHEMA, timestamp_columns=("created_at",))


CSV_ROUND_TRIP_SQL = """
SELECT id, company_id, type, status, price,
       CASE WHEN day_of_week <> '' THEN regexp_replace(day_of_week, '[^\\x{00}-\\x{FF}]', '?', 'g') END AS day_of_week,
       created_at
FROM freights
"""
