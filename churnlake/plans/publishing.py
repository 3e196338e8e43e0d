"""Register an existing lake in the session catalog for SQL-only clients."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.plans.lake import LAYER_TABLES, Lake
from churnlake.sources.partitions import is_bookkeeping


def publish(lake: Lake) -> None:
    """Register every table at its existing location; raise if a layer is missing or unreadable.

    No data is rewritten, and up-to-date catalog entries are left unchanged.
    """
    lake.register()
    for layer in LAYER_TABLES:
        lake.table(layer).verify()


def describe_catalog_columns(lake: Lake) -> DataFrame:
    """List each layer's columns with row and null counts, reading only through the catalog."""

    def describe_layer(layer: str) -> DataFrame:
        df = lake.spark.table(lake.table(layer).full_name)
        columns = [
            (name, dtype) for name, dtype in df.dtypes if not is_bookkeeping(name)
        ]
        column_stats = [
            F.struct(
                F.lit(layer).alias("layer"),
                F.lit(LAYER_TABLES[layer]).alias("table_name"),
                F.lit(position).alias("column_no"),
                F.lit(name.lower()).alias("column_name"),
                F.lit(dtype).alias("column_type"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(name)).alias("null_count"),
            )
            for position, (name, dtype) in enumerate(columns, start=1)
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return reduce(DataFrame.unionByName, map(describe_layer, LAYER_TABLES))
