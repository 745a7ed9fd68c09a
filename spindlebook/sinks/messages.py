"""Tables keyed by message, storing data such as its status or the email it triggered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spindlebook.operators.joins import lookup_join
from spindlebook.sinks.parquet import KeyedTable
from spindlebook.sources.schemas import DATE, columns

# All deliveries of a message have the same publish time, so deduplication only needs to check one partition.
MESSAGE_KEY = ("published_on", "request_id")


def get_message_table(
    spark: SparkSession, out_dir: str, name: str, schema: StructType
) -> KeyedTable:
    """Return a table with the columns of `schema`, partitioned by the message's UTC publish date."""
    return KeyedTable(
        spark,
        out_dir,
        name,
        columns(schema, published_on=DATE),
        "published_on",
        ["request_id"],
    )


def with_publish_date(messages: DataFrame) -> DataFrame:
    return messages.withColumn("published_on", F.col("published_at").cast("date"))


def filter_new_deliveries(deliveries: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the deliveries whose message is not yet in `table`."""
    table.recover()
    dated_df = with_publish_date(deliveries)
    return lookup_join(
        dated_df,
        table.read(dated_df.select("published_on").distinct()),
        MESSAGE_KEY,
        "anti",
    ).select(*deliveries.columns)
