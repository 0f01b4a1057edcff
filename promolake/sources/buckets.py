"""Range partitioning for tables that are upserted by campaign.

A bucket is a range of campaign ids. Ids increase over time, so the recent campaigns in a load
fall into a few buckets, and only those are rewritten. Ranges widen as ids grow, which keeps the
bucket count low. However large the table gets, a bucket spans under one percent of the ids below it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from promolake.sources.warehouse import DETAIL_SALT_BUCKETS, Table

# A bucket spans at least 2^18 ids, with at most 2^7 buckets between consecutive powers of two.
_MIN_WIDTH_BITS = 18
_DIVISION_BITS = 7


def campaign_bucket() -> Column:
    """Return a campaign's partition value: the lower bound of its id range."""
    width_bits = f"greatest(int(log2(abs(double(campaign_id)))) - {_DIVISION_BITS}, {_MIN_WIDTH_BITS})"
    return F.expr(f"shiftleft(shiftright(campaign_id, {width_bits}), {width_bits})")


def bucketed_table(name: str, zone: str) -> Table:
    """Define a table partitioned by its `campaign_bucket` column."""
    return Table(name, zone, ("campaign_bucket",), lanes=DETAIL_SALT_BUCKETS)
