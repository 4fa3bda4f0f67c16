"""What the vector operators share: which vectors count, and how tables of them become matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checked_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, vector) of all rows (vec_id, embedding); ``vector`` is NULL where it can't be compared.

    That holds for vectors that are NULL or zero, hold NULL or non-finite components, or have another
    length than most.
    """
    vector = F.col("embedding").cast("array<float>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    every = rows.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    good = F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    length = every.where(good).agg(F.mode(F.size("vector"), True)).first()[0]
    return every.select("vec_id", F.when(good & (F.size("vector") == (length or 0)), F.col("vector")).alias("vector"))


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows (vec_id, embedding) that have an id and a vector that can be compared."""
    return checked_vectors(rows).where("vec_id is not null and vector is not null")


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    """A column of equally long number lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1) if rows else np.zeros((0, 1), np.float32)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products in double precision; equal vectors get equal results wherever they stand."""
    return np.einsum("id,jd->ij", a.astype(np.float64), b.astype(np.float64))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine similarities in double precision."""
    norm = lambda x: np.sqrt(np.einsum("id,id->i", x.astype(np.float64), x.astype(np.float64)))
    return products(a, b) / norm(a)[:, None] / norm(b)
