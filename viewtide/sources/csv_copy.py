"""CSV reader and writer that round-trip arbitrary text losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting with a header. Null is written as an empty field and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new directory at ``path``."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read one or more directories written by ``write_csv``."""
    # Spark reads empty fields and any string equal to ``nullValue`` as null. The default is the
    # empty string, so use a random sentinel that does not occur in the data.
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex)
        .csv(path)
    )
