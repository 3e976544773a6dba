"""Track each user's payment devices and alert on new ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    current_timestamp,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
)

from riskframe.operators.joins import lookup_join
from riskframe.operators.keyed import first_per_key
from riskframe.operators.ordered import SplitWindow
from riskframe.sinks.tables import StoredTable
from riskframe.streaming.runtime import (
    cached,
    foreach_batch_writer,
    deduplicate_stream,
    run_streams,
)

_USER_DEVICE_KEY = ["user_id", "device_id"]


def known_device_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the table of first uses per user and device, with the user's count of previously used devices.

    ``noticed_in`` is the message ID the pair was first stored with. Later corrections never have a higher ID.
    """
    schema = """
        user_id STRING, device_id STRING, message_id BIGINT, transaction_id STRING, known_devices BIGINT,
        noticed_in BIGINT"""
    return StoredTable(
        spark,
        f"{target}/known_devices",
        schema,
        keys=_USER_DEVICE_KEY,
        sorted_by="noticed_in",
    )


def read_device_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Read the stored alerts: the first use of each device, excluding each user's earliest device."""
    return (
        known_device_table(spark, target)
        .read()
        .filter(col("known_devices") > 0)
        .drop("noticed_in")
    )


def run_new_device_alerts(
    feed: DataFrame, target: str, poll_seconds: float | None = None
) -> DataFrame:
    """Alert when a known user pays from a new device.

    State never expires: it holds one small row per user-device pair and per user. Stored alerts are read and
    rewritten only when an out-of-order first use changes their device count.
    """
    spark = feed.sparkSession
    table = known_device_table(spark, target)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            changed = batch_df.filter(isnotnull("device_id") & col("changed")).drop(
                "changed", "devices"
            )
            (min_id,) = changed.agg(F.min("message_id")).first()
            stored = table.read(
                col("noticed_in") >= min_id,
                before=batch_id,
                matching=changed.select("user_id"),
            )
            usage = (
                stored.drop("known_devices")
                .filter(col("message_id") >= min_id)
                .unionByName(changed)
            )
            newest_first = SplitWindow.fit(
                usage, ["user_id"], [bitwise_not("message_id")]
            )
            ranked = newest_first.row_number(
                first_per_key(usage, _USER_DEVICE_KEY, ["message_id"]), "from_last"
            )
            totals = batch_df.filter(isnull("device_id")).select("user_id", "devices")
            updates = lookup_join(ranked, totals, ["user_id"]).withColumn(
                "known_devices", expr("devices - from_last")
            )
            table.append(
                updates.join(
                    stored,
                    [*_USER_DEVICE_KEY, "message_id", "known_devices"],
                    "left_anti",
                ),
                batch_id,
            )

    run_streams(
        spark,
        target,
        poll_seconds,
        {"devices": foreach_batch_writer(_aggregate_device_usage(feed), process_batch)},
    )
    return read_device_alerts(spark, target)


def _aggregate_device_usage(feed: DataFrame) -> DataFrame:
    """Aggregate the first use of each user-device pair and the device count of each user.

    ``changed`` flags first uses updated by this micro-batch. Per-user counts have a null ``device_id``.
    A stream supports only one aggregation, so both row types are computed together.
    """
    # current_timestamp() is the micro-batch timestamp, so it is deterministic on replay.
    usage = feed.dropna(subset=_USER_DEVICE_KEY).select(
        *_USER_DEVICE_KEY,
        "message_id",
        "transaction_id",
        current_timestamp().alias("seen"),
    )
    new_pairs = deduplicate_stream(usage, _USER_DEVICE_KEY, "message_id").select(
        "user_id", lit(1).alias("devices")
    )
    pair_and_user_rows = usage.withColumn(
        "device_id", explode(array("device_id", lit(None)))
    )
    first_use = F.min(struct("message_id", "seen", "transaction_id"))
    return (
        pair_and_user_rows.unionByName(new_pairs, allowMissingColumns=True)
        .groupBy(*_USER_DEVICE_KEY)
        .agg(
            first_use["message_id"].alias("message_id"),
            first_use["transaction_id"].alias("transaction_id"),
            (first_use["seen"] == F.max("seen")).alias("changed"),
            F.min(struct("seen", "message_id"))["message_id"].alias("noticed_in"),
            F.sum("devices").alias("devices"),
        )
    )
