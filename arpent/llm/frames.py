"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arpent.llm.batches import slices


def map_text_batches(
    docs: DataFrame, batch_fn: Callable[[pa.Array], list], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to batches of texts.

    ``batch_fn`` returns one array per column. Only ``text`` is sent to Python, with no shuffle.
    """
    field_names = StructType.fromDDL(schema).names

    @F.arrow_udf(schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        results = [
            pa.StructArray.from_arrays(batch_fn(chunk), field_names)
            for chunk in slices(texts)
        ]
        return pa.concat_arrays(results)

    result_struct = compute_columns(F.col("text").cast("string"))
    return docs.withColumns({name: result_struct[name] for name in field_names})


def sum_over_partitions(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Sum the length-``size`` vectors that ``partition_fn`` computes from each partition's batches.

    Aggregation runs on the executors, so the driver collects one vector for any partition count.
    """

    def compute_sparse_vector(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches).astype(np.float64)
        indices = np.flatnonzero(vector)
        yield pa.record_batch({"place": indices, "value": vector[indices]})

    partial_sums = rows.mapInArrow(compute_sparse_vector, "place long, value double")
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total
