"""Where tables come from.

A *catalog* turns a table name into a DataFrame with the declared schema.
The reconciliation jobs read the source side (movements, client master data)
from one catalog and the target side (balances, orders, issues) from another,
so the two systems can be two databases, two folders or one of each.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import TABLES


class Catalog:
    """Reads named tables; subclasses decide where they live."""

    spark: SparkSession

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        raise NotImplementedError

    def schema_of(self, name: str, schema: T.StructType | None) -> T.StructType | None:
        return schema if schema is not None else TABLES.get(name)


@dataclass
class ParquetCatalog(Catalog):
    """Tables stored as ``<root>/<name>.parquet`` (a file or a folder of parts).

    Reading with the declared schema keeps types fixed whatever the writer
    inferred, and lets Spark prune columns and push filters into the scan.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        declared = self.schema_of(name, schema)
        reader = self.spark.read
        if declared is not None:
            reader = reader.schema(declared)
        return reader.parquet(self.path(name))


@dataclass
class JdbcCatalog(Catalog):
    """Tables read over JDBC, in parallel ranges when a partition column is given.

    ``partitions`` maps a table name to ``(column, lower, upper, num_partitions)``
    so a large table is read as many concurrent range queries instead of one.
    Results are cast to the declared schema.
    """

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    table_names: dict[str, str] = field(default_factory=dict)
    partitions: dict[str, tuple[str, int, int, int]] = field(default_factory=dict)
    fetchsize: int = 10000

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = (
            self.spark.read.format("jdbc")
            .option("url", self.url)
            .option("dbtable", self.table_names.get(name, name))
            .option("fetchsize", str(self.fetchsize))
            .options(**self.properties)
        )
        if name in self.partitions:
            column, lower, upper, num = self.partitions[name]
            reader = (
                reader.option("partitionColumn", column)
                .option("lowerBound", str(lower))
                .option("upperBound", str(upper))
                .option("numPartitions", str(num))
            )
        df = reader.load()
        declared = self.schema_of(name, schema)
        if declared is None:
            return df
        lower_names = {c.lower(): c for c in df.columns}
        return df.select(
            *[F.col(lower_names[f.name.lower()]).cast(f.dataType).alias(f.name) for f in declared.fields]
        )


@dataclass
class Sides:
    """The two systems of a reconciliation: the source of closing balances and the target."""

    source: Catalog
    target: Catalog

    @classmethod
    def one_folder(cls, spark: SparkSession, root: str) -> "Sides":
        cat = ParquetCatalog(spark, root)
        return cls(cat, cat)


SOURCE_TABLES = (
    "client_register", "client_account_types", "client_settlement", "market_map",
    "cash_movements", "position_movements",
)
TARGET_TABLES = ("cash_accounts", "position_accounts", "queued_orders", "cash_issues", "position_issues")


def two_database_read(sides: Sides, tables: tuple[str, ...] = ("cash_movements", "cash_accounts")) -> DataFrame:
    """Read each named table from the side that owns it, in one job.

    Returns one row per table with the side it came from, its row count and
    the number of distinct client codes, so an operator can see at a glance
    that both systems were reached and how large each side is.
    """
    parts = []
    for name in tables:
        side, cat = ("source", sides.source) if name in SOURCE_TABLES else ("target", sides.target)
        df = cat.read(name)
        client = "clntcode" if "clntcode" in df.columns else "clientid"
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.approx_count_distinct(client).alias("clients"),
            ).select(F.lit(side).alias("side"), F.lit(name).alias("table_name"), "rows", "clients")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
