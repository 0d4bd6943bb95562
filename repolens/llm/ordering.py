"""Documents in the order of their ids, spread over many tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_bounds(documents: DataFrame, parts: int) -> list[int]:
    """Up to ``parts - 1`` ids that split the documents into nearly even ranges."""
    shares = [i / parts for i in range(1, parts)]
    if not shares:
        return []
    found = documents.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0]
    return sorted(set(found or []))


def range_of(bounds: list[int], doc_id: str = "doc_id") -> Column:
    """Number of the id range a row lies in, from 0 for the smallest ids."""
    edges = np.asarray(bounds, dtype=np.int64)

    @F.pandas_udf("int")
    def part(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, ids.to_numpy(), side="left").astype("int32"))

    return part(doc_id)
