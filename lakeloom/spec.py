"""Table specifications: what identifies a row, which column versions it, how it is laid out."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """Describes one replicated table.

    ``keys`` is the business key (one or more columns), ``version`` the column that orders a
    key's versions, ``partition_by`` the directory partition column of both layers, and
    ``schema`` the declared column order and types every layer is read back with.
    """

    name: str
    keys: tuple[str, ...]
    version: str
    partition_by: str
    schema: T.StructType

    @property
    def columns(self) -> list[str]:
        return list(self.schema.names)

    @property
    def payload(self) -> list[str]:
        """Columns that are neither key nor version."""
        return [c for c in self.columns if c not in self.keys and c != self.version]

    @property
    def key_and_version(self) -> list[str]:
        return [*self.keys, self.version]

    def with_columns(self, *fields: T.StructField) -> TableSpec:
        """The same table with further columns at the end. Files written before they existed read
        as NULL there."""
        return replace(self, schema=T.StructType([*self.schema.fields, *fields]))

    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema.fields)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER = TableSpec(
    name="customer",
    keys=("customerid",),
    version="modifieddate",
    partition_by="territoryid",
    schema=_schema(
        ("customerid", T.LongType()),
        ("territoryid", T.IntegerType()),
        ("accountnumber", T.StringType()),
        ("customertype", T.StringType()),
        ("rowguid", T.BinaryType()),
        ("modifieddate", T.TimestampType()),
    ),
)

ADDRESS = TableSpec(
    name="address",
    keys=("addressid",),
    version="modifieddate",
    partition_by="stateprovinceid",
    schema=_schema(
        ("addressid", T.LongType()),
        ("addressline1", T.StringType()),
        ("addressline2", T.StringType()),
        ("city", T.StringType()),
        ("stateprovinceid", T.IntegerType()),
        ("postalcode", T.StringType()),
        ("rowguid", T.BinaryType()),
        ("modifieddate", T.TimestampType()),
    ),
)

CUSTOMERADDRESS = TableSpec(
    name="customeraddress",
    keys=("customerid", "addressid"),
    version="modifieddate",
    partition_by="addresstypeid",
    schema=_schema(
        ("customerid", T.LongType()),
        ("addressid", T.LongType()),
        ("addresstypeid", T.IntegerType()),
        ("rowguid", T.BinaryType()),
        ("modifieddate", T.TimestampType()),
    ),
)

TABLES: dict[str, TableSpec] = {s.name: s for s in (CUSTOMER, ADDRESS, CUSTOMERADDRESS)}

# Lookup tables joined into the customer-address dimension; fixed in size, read as they are.
SALES_TERRITORY = _schema(
    ("territoryid", T.IntegerType()),
    ("name", T.StringType()),
    ("countryregioncode", T.StringType()),
    ("territorygroup", T.StringType()),
    ("modifieddate", T.TimestampType()),
)
STATE_PROVINCE = _schema(
    ("stateprovinceid", T.IntegerType()),
    ("stateprovincecode", T.StringType()),
    ("name", T.StringType()),
    ("territoryid", T.IntegerType()),
    ("modifieddate", T.TimestampType()),
)
ADDRESS_TYPE = _schema(
    ("addresstypeid", T.IntegerType()),
    ("name", T.StringType()),
    ("modifieddate", T.TimestampType()),
)
