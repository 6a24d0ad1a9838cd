"""lakeloom: keep a two-layer lake of relational tables up to date with Spark.

Each table is described by a :class:`~lakeloom.spec.TableSpec` (business key, version
column, partition column and declared schema). Snapshots of the operational table are
loaded into an append-only *history* layer; the *current* layer holds the newest version of
every key and is rebuilt or upserted from history. All data work runs as Spark DataFrame
plans; layers are partitioned Parquet published atomically through a small commit log.
"""

from lakeloom.sources.layer import Lake, Layer
from lakeloom.spec import ADDRESS, CUSTOMER, CUSTOMERADDRESS, TABLES, TableSpec

__all__ = ["ADDRESS", "CUSTOMER", "CUSTOMERADDRESS", "TABLES", "Lake", "Layer", "TableSpec"]
