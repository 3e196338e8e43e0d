"""Near-duplicate embeddings: the groups that links of a high cosine connect."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.arrays import build_binary_array, unpack_list_array, sum_runs
from churnlake.llm.columns import id_sort_key
from churnlake.llm.components import get_component_representatives
from churnlake.llm.grid_join import GridJoinConfig, grid_join
from churnlake.operators.lookup import LookupTable
from churnlake.sources.scratch import materialize


def group_similar_embeddings(
    embeddings: DataFrame,
    settings: GridJoinConfig = GridJoinConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Per row its id, `n_links`, `component_id` (the smallest id reachable) and `kept`.

    Two rows are linked if the cosine of their vectors, in double precision, is at least
    `min_cosine`. A vector that is null, empty or zero, or has a null or non-finite component, links
    with nothing, and neither do vectors of different lengths. Copies of a vector are compared once
    and counted each, repeated rows included. A row is kept if its id names its group; a null id
    does so only if the group has no other. Other columns are ignored.
    """
    is_single = embeddings.select(vector_column).dtypes[0][1] == "array<float>"
    kind, dtype = (
        ("array<float>", np.float32) if is_single else ("array<double>", np.float64)
    )
    vector = F.arrow_udf(_serialize_vectors, "binary")(F.col(vector_column).cast(kind))
    rows = materialize(
        embeddings.select(
            F.col(id_column).alias("id"), vector.alias("vector")
        ).withColumn("digest", F.unhex(F.sha2("vector", 256)))
    )
    # Node numbers differ from run to run, but are stored before they are used and never returned.
    classes = materialize(
        rows.dropna(subset="vector")
        .groupBy("digest", "vector")
        .agg(F.min(id_sort_key("id")).alias("first"), F.count(F.lit(1)).alias("rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    joined = materialize(grid_join(classes, np.dtype(dtype), settings))
    stars = joined.filter(F.col("node") != F.col("parent")).select("node", "parent")
    partners = joined.groupBy("node").agg(F.sum("partners").alias("partners"))
    linked = materialize(
        get_component_representatives(classes, stars)
        .join(classes.select("node", "digest", "rows"), "node")
        .join(partners, "node", "left")
        .select(
            "digest",
            "first",
            (F.col("rows") - 1 + F.zeroifnull("partners")).alias("n_links"),
        )
    )
    component = F.coalesce("first.id", "id")
    return (
        LookupTable(linked, ["digest"])
        .join_by_shuffle(rows.drop("vector"), "left")
        .select(
            F.col("id").alias(id_column),
            F.zeroifnull("n_links").alias("n_links"),
            component.alias("component_id"),
            F.col("id").eqNullSafe(component).alias("kept"),
        )
    )


def _serialize_vectors(vectors: pa.Array) -> pa.Array:
    """The bytes of each vector's components; null if it has no direction."""
    offsets, values = unpack_list_array(vectors)
    values = values.to_numpy(zero_copy_only=False)
    usable = (sum_runs(values != 0, offsets) > 0) & (
        sum_runs(~np.isfinite(values), offsets) == 0
    )
    # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
    spelled = build_binary_array(values.itemsize * offsets, values + 0)
    return pc.if_else(usable, spelled, None).cast(pa.binary())
