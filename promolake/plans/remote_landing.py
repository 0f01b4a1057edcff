"""Land a Parquet export in the raw zone of an object store."""

import logging

from pyspark.sql import DataFrame, SparkSession

from promolake.sources import inputs
from promolake.sources.object_store import BUCKET_SETTING, connect_bucket
from promolake.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

LANDED_EXPORT = Table("landed_export", "raw")


def object_store_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch export under raw/ in the configured bucket, and read it back.

    Fails before reading any data if the bucket's credentials are missing. Falls back to
    the cluster's shared directory if no bucket is configured.
    """
    if base_uri := connect_bucket(spark):
        warehouse = Warehouse(spark, base_uri)
    else:
        warehouse = Warehouse.temporary(spark)
        log.warning(
            "%s is not set; landing in %s instead", BUCKET_SETTING, warehouse.base
        )
    return warehouse.replace(LANDED_EXPORT, inputs.RAW_CAMPAIGNS.read(spark, data_dir))
