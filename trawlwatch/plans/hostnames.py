"""Persistent hostname table, maintained from a change feed of upserts and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from trawlwatch.functions.addresses import hostname_after_update
from trawlwatch.operators.enrich import clean_lookup
from trawlwatch.sources.folders import Folder
from trawlwatch.sources.merged_table import MergedTable

_SCHEMA = "src_ip string, hostname string, update_id bigint, resolved_at timestamp"


def _latest_per_address(rows: DataFrame) -> DataFrame:
    latest = F.max(struct("resolved_at", "update_id", "hostname")).alias("latest")
    merged = rows.groupBy("src_ip").agg(latest)
    return merged.select(
        "src_ip", "latest.hostname", "latest.update_id", "latest.resolved_at"
    )


class HostnameTable:
    """Stores the latest update per IP address, so merges are idempotent and order-independent.

    A deleted address is kept as a tombstone (null hostname) so an older update cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergedTable(Folder(spark, path), _SCHEMA, _latest_per_address)

    def load(self, lookup: DataFrame) -> None:
        """Clean and upsert a lookup. Its rows have no timestamp, so any update supersedes them."""
        null_version_columns = [
            "bigint(NULL) AS update_id",
            "timestamp(NULL) AS resolved_at",
        ]
        self._table.upsert(
            clean_lookup(lookup).selectExpr("src_ip", "hostname", *null_version_columns)
        )

    def apply(self, updates: DataFrame) -> None:
        """Merge a batch of updates from the change feed."""
        changes = updates.filter(col("client").isNotNull()).select(
            col("client").alias("src_ip"),
            hostname_after_update().alias("hostname"),
            "update_id",
            "resolved_at",
        )
        self._table.upsert(changes)

    def read(self) -> DataFrame:
        return self._table.read().filter(col("hostname").isNotNull())
