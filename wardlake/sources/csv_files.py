"""Lossless CSV export and import for any table.

The dialect is RFC 4180. A null is an empty field and an empty string is a quoted empty field. Values may
contain line breaks, which makes a file unsplittable, so exports keep their files small.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_RECORD_COLUMN = "unreadable_record"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default value would drop a NUL character next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_csv(df: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=max_records_per_file).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with the given schema, keeping the raw text of malformed records in ``unreadable_record``."""
    read_schema = StructType(
        [*schema.fields, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    # Spark reads every field that equals nullValue as null, quoted or not. A random sentinel that
    # appears in no file ensures that only unquoted empty fields become null.
    options = {
        **_CSV_OPTIONS,
        "nullValue": uuid4().hex,
        "multiLine": True,
        "enforceSchema": False,
    }
    return (
        spark.read.schema(read_schema)
        .options(**options, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN)
        .csv(path)
    )
