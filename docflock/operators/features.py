"""Composable transformations from text to hashed TF-IDF vectors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflock.functions.text import (
    is_stop_word,
    null_to_empty,
    tokens,
    without_stop_words,
)
from docflock.functions.vectors import DEFAULT_WIDTH
from docflock.storage import files

# Maximum vector width. Caps the IDF weights, which are sent to every task, at 32 MB.
MAX_WIDTH = 2**22

# Sentinel bucket added to every document, so the same aggregation also yields the document count.
_DOC_COUNT_BUCKET = -1

TokenizerFn = Callable[[Column], Column]


def validate_width(width: int) -> None:
    if not 1 <= width <= MAX_WIDTH:
        raise ValueError(
            f"the vector width must lie between 1 and {MAX_WIDTH}, not {width}"
        )


def tokenize(documents: DataFrame, tokenizer: TokenizerFn = tokens) -> DataFrame:
    """Split ``content`` into a lowercase ``tokens`` column. Null content is treated as empty."""
    return documents.withColumn("tokens", tokenizer(null_to_empty("content")))


def remove_stop_words(documents: DataFrame) -> DataFrame:
    """Add a ``terms`` column containing ``tokens`` with English stop words removed."""
    return documents.withColumn("terms", without_stop_words("tokens"))


def tokenize_documents(
    documents: DataFrame, tokenizer: TokenizerFn = tokens
) -> DataFrame:
    """Tokenize and remove stop words, replacing ``content`` with ``terms``."""
    return remove_stop_words(tokenize(documents, tokenizer)).drop("content", "tokens")


def explode_terms(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one (``keep_cols``, term) row per term occurrence, including empty terms."""
    occurrences = tokenize(documents).select(
        *keep_cols, F.explode_outer("tokens").alias("term")
    )
    return occurrences.filter(~is_stop_word("term"))


def hashed_tf(
    documents: DataFrame, width: int = DEFAULT_WIDTH, output_col: str = "counts"
) -> DataFrame:
    """Add an ML vector of term frequencies, hashing ``terms`` into ``width`` MurmurHash3 buckets."""
    validate_width(width)
    return HashingTF(
        inputCol="terms", outputCol=output_col, numFeatures=width
    ).transform(documents)


def compute_term_counts(
    documents: DataFrame, width: int = DEFAULT_WIDTH, tokenizer: TokenizerFn = tokens
) -> DataFrame:
    """Replace ``content`` with its hashed term ``counts``."""
    return hashed_tf(tokenize_documents(documents, tokenizer), width).drop("terms")


def get_active_buckets(vector_col: str = "counts") -> Column:
    """Return the indices of the non-empty buckets in ascending order."""
    return F.unwrap_udt(vector_col)["indices"]


def to_bucket_map(vector_col: str = "counts") -> Column:
    """Return a map from each non-empty bucket to its count or weight."""
    return F.map_from_arrays(
        get_active_buckets(vector_col), F.unwrap_udt(vector_col)["values"]
    )


@dataclass(frozen=True)
class IdfWeights:
    """A corpus's document count and per-bucket document frequencies, used to compute IDF."""

    n_docs: int
    doc_freq: np.ndarray

    SCHEMA = "bucket int, doc_freq bigint, n_docs bigint, idf double"

    @property
    def width(self) -> int:
        return len(self.doc_freq)

    @property
    def idf(self) -> np.ndarray:
        return np.log((self.n_docs + 1) / (self.doc_freq + 1))

    def __add__(self, other: IdfWeights) -> IdfWeights:
        return IdfWeights(self.n_docs + other.n_docs, self.doc_freq + other.doc_freq)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a table with one row per bucket, including empty buckets."""
        columns = {
            "bucket": np.arange(self.width, dtype=np.int32),
            "doc_freq": self.doc_freq,
            "n_docs": np.full(self.width, self.n_docs, np.int64),
            "idf": self.idf,
        }
        with files.publish(spark, path) as staging_path:
            files.write_small_table(spark, staging_path, pa.table(columns))

    @classmethod
    def table(cls, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(cls.SCHEMA).parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, width: int = DEFAULT_WIDTH
    ) -> IdfWeights:
        """Load saved weights. Raise on a width mismatch, since terms would hash to other buckets."""
        validate_width(width)
        stored = cls.table(spark, path).limit(width + 1).toArrow().sort_by("bucket")
        if not np.array_equal(stored["bucket"].to_numpy(), np.arange(width)):
            raise ValueError(f"the weights in {path} were not fitted at width {width}")
        return cls(stored["n_docs"][0].as_py(), stored["doc_freq"].to_numpy())


def compute_document_frequencies(
    table: DataFrame, buckets: Column, sign: Column, width: int
) -> IdfWeights:
    """Sum ``sign`` over all rows for ``n_docs``, and per bucket in ``buckets`` for ``doc_freq``."""
    exploded_buckets = F.explode(F.array_append(buckets, _DOC_COUNT_BUCKET))
    totals = (
        table.select(sign.alias("sign"), exploded_buckets.alias("bucket"))
        .groupBy("bucket")
        .agg(F.sum("sign").alias("total"))
        .toArrow()
    )
    counts = np.zeros(width + 1, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["total"].to_numpy()
    return IdfWeights(int(counts[_DOC_COUNT_BUCKET]), counts[:width])


def fit_idf(term_counts: DataFrame, width: int = DEFAULT_WIDTH) -> IdfWeights:
    """Fit IDF weights on ``counts``. Documents with no terms are included in the document count."""
    return compute_document_frequencies(
        term_counts, get_active_buckets(), F.lit(1), width
    )


def apply_idf(term_counts: DataFrame, weights: IdfWeights) -> DataFrame:
    """Replace ``counts`` with unnormalised TF-IDF ``features``: each count times its bucket's IDF."""
    product = ElementwiseProduct(
        scalingVec=Vectors.dense(weights.idf), inputCol="counts", outputCol="features"
    )
    return product.transform(term_counts).drop("counts")


def to_dense(vectors: DataFrame) -> DataFrame:
    """Convert ``features`` from an ML vector to an array with one value per bucket."""
    return vectors.withColumn("features", vector_to_array(F.col("features")))


def to_sparse(vectors: DataFrame) -> DataFrame:
    """Convert ``features`` from an ML vector to a map containing only the non-empty buckets."""
    return vectors.withColumn("features", to_bucket_map("features"))
