"""CSV reading and writing with lossless round trips."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Nulls are empty fields and empty strings are "". Quotes are escaped by doubling, as spreadsheet programs expect.
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def csv_field(text: Column) -> Column:
    """Format a string as a CSV field, quoting and escaping it as `write_csv` does."""
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when((text == "") | text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def csv_line(fields: Sequence[Column], num_cols: int) -> Column:
    """Join `fields` into a CSV line, padded with nulls to `num_cols`. Strings must be escaped with `csv_field` first."""
    string_fields = [F.coalesce(field.cast("string"), F.lit("")) for field in fields]
    return F.concat_ws(",", *string_fields, *[F.lit("")] * (num_cols - len(fields)))


def write_csv(
    df: DataFrame, path: str, partition_cols: Sequence[str] = (), header: bool = True
) -> None:
    """Write one CSV file per partition. Reading the files in filename order preserves the input's sort order.

    With `partition_cols`, output is partitioned into directories, and only those that receive rows are overwritten.
    """
    writer = df.write.options(
        **CSV_OPTIONS, partitionOverwriteMode="dynamic"
    ).partitionBy(*partition_cols)
    writer.csv(path, mode="overwrite", header=header)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType, header: bool = True
) -> DataFrame:
    """Recursively read files written by `write_csv`, failing on a header mismatch or malformed record."""
    # Spark reads "" as null unless nullValue is set, so use a random sentinel that appears in no file.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, header=header, recursiveFileLookup=True
    )
    return reader.csv(
        path,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=null_sentinel,
    )
