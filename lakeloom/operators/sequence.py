"""The next version of the same key, computed without grouping a key into one task.

A window partitioned by the key would put every version of a hot key (one key may hold a large
share of a table) into a single task. Instead the distinct (key, version) pairs are range
partitioned on (key, version), which splits a hot key over several partitions. The next
version is found inside each partition with a window over (partition, key); the last pair of a
key in a partition takes the first pair of the next non-empty partition when that pair belongs
to the same key. The table of partition boundaries has one row per partition, so it is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.session import checkpoint_dir

_PID = "__range_part"
_FIRST = "__range_first"
_NEXT_FIRST = "__range_next_first"


def next_version(pairs: DataFrame, keys: list[str] | tuple[str, ...], version: str, out: str = "next_version") -> DataFrame:
    """For distinct, non-NULL (keys, version) rows: the key's smallest larger version, or NULL.

    The range-partitioned pairs are checkpointed (to the session's shared checkpoint folder)
    so that both uses below see the same partition boundaries.
    """
    cols = [*keys, version]
    checkpoint_dir(pairs.sparkSession)
    ranged = pairs.select(*cols).repartitionByRange(*cols).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)

    within = Window.partitionBy(_PID, *keys).orderBy(version)
    local = ranged.withColumn(out, F.lead(version).over(within))

    firsts = ranged.groupBy(_PID).agg(F.min(F.struct(*cols)).alias(_FIRST))
    boundaries = firsts.select(_PID, F.lead(_FIRST).over(Window.orderBy(_PID)).alias(_NEXT_FIRST))

    joined = local.join(F.broadcast(boundaries), on=_PID, how="left")
    same_key = F.col(_NEXT_FIRST).isNotNull()
    for k in keys:
        same_key = same_key & (F.col(f"{_NEXT_FIRST}.{k}") == F.col(k))
    carried = F.when(F.col(out).isNull() & same_key, F.col(f"{_NEXT_FIRST}.{version}")).otherwise(F.col(out))
    return joined.select(*cols, carried.alias(out))
