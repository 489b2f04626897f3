"""Raw input tables and their declared schemas.

Each input is a Parquet table named ``<name>.parquet`` in a data folder.  The
vault sources are read with the column types the vault declares for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schemas of the order-entry sources, as the vault lands them.
CUSTOMER_DDL = ("c_custkey BIGINT, c_name STRING, c_address STRING, c_nationkey BIGINT, "
                "c_phone STRING, c_acctbal DECIMAL(18,2), c_mktsegment STRING, c_comment STRING")
ORDERS_DDL = ("o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DECIMAL(18,2), "
              "o_orderdate DATE, o_orderpriority STRING, o_clerk STRING, o_shippriority INT, "
              "o_comment STRING")
LINEITEM_DDL = ("l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
                "l_quantity DECIMAL(18,2), l_extendedprice DECIMAL(18,2), l_discount DECIMAL(18,2), "
                "l_tax DECIMAL(18,2), l_returnflag STRING, l_linestatus STRING, l_shipdate DATE, "
                "l_commitdate DATE, l_receiptdate DATE, l_shipinstructs STRING, l_shipmode STRING, "
                "l_comment STRING")
NATION_DDL = "n_nationkey BIGINT, n_name STRING, n_regionkey BIGINT, n_comment STRING"
REGION_DDL = "r_regionkey BIGINT, r_name STRING, r_comment STRING"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def conform(df: DataFrame, ddl: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns by name, cast to their declared types.

    Columns named in ``keep`` (landing metadata such as ``load_batch``) follow
    unchanged; a declared column missing from the input becomes NULL.
    """
    schema = StructType.fromDDL(ddl)
    present = set(df.columns)
    cols = [(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    return df.select(*cols, *keep)


def stream_path(data_dir: str, table: str) -> str:
    """Path for a file stream of the table, whether it is one file or a folder of part files.

    A file stream takes a plain path for a folder; a pattern matches either.
    """
    return f"{data_dir}/{table}.parque[t]"
