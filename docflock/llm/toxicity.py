"""Toxicity severity scoring using ordinal regression on word and word-stem features.

Spark counts each feature per grade over a bounded sample of labelled documents and selects the most
predictive ones. The regression is fitted on those, and scoring is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docflock.llm import ordinal
from docflock.llm.batches import slice_by_bytes, utf8_bytes
from docflock.llm.documents import broadcast_if_small, materialize_and_release_shuffle
from docflock.llm.expressions import quoted_col, text_or_empty

# Word prefixes of these byte lengths are used as features alongside whole words to cover inflections.
STEM_BYTES = (4, 5, 6, 7)
MAX_GRADES = 256

# The feature hash occupies the upper bits of a long, leaving the lower bits for a row or grade index.
_LOW_BITS_MASK = np.uint64(2**16 - 1)
_SLICE_BYTES = 2**20
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_PREFILTER_SHIFT = np.uint64(44)


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model: ascending ``grades``, ``thresholds`` between them and weighted ``features``."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = 50_000,
    max_features: int = 4096,
    penalty: float = 0.3,
    seed: int = 0,
) -> SeverityModel:
    """Fit a severity model on at most ``max_documents`` labelled documents, sampled by id hash.

    ``labels`` must contain ``id_col`` and an integer ``grade_col`` with up to 256 ordered grades.
    The fit collects a sparse binary matrix of sampled documents by at most ``max_features`` features
    to the driver. Labels with a null or unmatched id or a null grade are ignored. Duplicate ids are
    reduced to their maximum grade and maximum text. With no labels, the model has the single grade 0.
    """
    sampled_labels_df = (
        labels.select(
            quoted_col(id_col).alias("id"),
            quoted_col(grade_col).cast("int").alias("grade"),
        )
        .dropna()
        .join(docs.select(quoted_col(id_col).alias("id")).distinct(), "id", "left_semi")
        .groupBy("id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64(F.lit(seed), "id"), "id")
        .limit(max_documents)
    )
    sampled_labels_df = materialize_and_release_shuffle(sampled_labels_df, "labels")
    grade_counts = dict(sampled_labels_df.groupBy("grade").count().collect())
    grades = np.array(sorted(grade_counts) or [0], np.int32)
    if len(grades) > MAX_GRADES:
        raise ValueError(f"{grade_col} has more than {MAX_GRADES} grades")
    if len(grades) == 1:
        return SeverityModel(grades, np.zeros(0), np.zeros(0, np.uint64), np.zeros(0))

    level = (F.array_position(F.lit(grades.tolist()), F.col("grade")) - 1).alias(
        "level"
    )
    training_df = (
        docs.select(
            quoted_col(id_col).alias("id"), text_or_empty(text_col).alias("text")
        )
        .join(broadcast_if_small(sampled_labels_df), "id")
        .groupBy("id", level)
        .agg(F.max("text").alias("text"))
    )
    training_df = materialize_and_release_shuffle(training_df, "labelled-texts")
    features = _select_features(
        training_df, np.array([grade_counts[g] for g in grades]), max_features
    )

    @F.arrow_udf("array<int>")
    def feature_indices_udf(texts: pa.Array) -> pa.Array:
        row_indices, feature_indices = _lookup_known_features(texts, features)
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, feature_indices.astype(np.int32))

    training_table = (
        training_df.select("id", "level", feature_indices_udf("text").alias("present"))
        .toArrow()
        .sort_by("id")
    )
    sparse_features = training_table["present"].combine_chunks()
    weights, thresholds = ordinal.fit(
        sparse_features.value_parent_indices().to_numpy(),
        sparse_features.flatten().to_numpy().astype(np.intp),
        training_table["level"].to_numpy(),
        len(features),
        penalty,
    )
    return SeverityModel(
        grades, thresholds, features[weights > 0], weights[weights > 0]
    )


def score_severity(
    docs: DataFrame,
    model: SeverityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``toxic``, ``grade`` and ``expected_severity`` for each input row.

    ``grade`` is the median of the predicted distribution, with ties going to the lower grade.
    ``toxic`` is true if it is above the lowest grade. Null and empty texts have no features, so they
    get the model's minimum severity.
    """

    @F.arrow_udf("toxic boolean, grade int, expected_severity double")
    def severity_udf(texts: pa.Array) -> pa.Array:
        row_indices, feature_indices = _lookup_known_features(texts, model.features)
        scores = np.bincount(row_indices, model.weights[feature_indices], len(texts))
        exceedance_probs = ordinal.compute_exceedance_probabilities(
            scores, model.thresholds
        )
        level = (exceedance_probs > 0.5).sum(axis=1)
        columns = [
            level > 0,
            model.grades[level],
            model.grades[0] + exceedance_probs @ np.diff(model.grades),
        ]
        return pa.StructArray.from_arrays(
            columns, ["toxic", "grade", "expected_severity"]
        )

    scored_df = docs.select(
        quoted_col(id_col).alias("doc_id"),
        severity_udf(text_or_empty(text_col)).alias("result"),
    )
    return scored_df.select("doc_id", "result.*")


def _select_features(
    training_df: DataFrame, grade_counts: np.ndarray, count: int
) -> np.ndarray:
    """Return the top ``count`` features most overrepresented above any grade, sorted by hash.

    The excess (observed minus expected documents) is divided by the smoothed document count to the
    power 0.75. This lies between a test statistic (0.5) and a proportion (1), so neither very common
    nor very rare features dominate the selection.
    """
    doc_count = F.sum("documents")
    excess_counts = [
        F.sum(F.when(F.col("level") > level, F.col("documents")).otherwise(0))
        - base_rate * doc_count
        for level, base_rate in enumerate(
            (1 - np.cumsum(grade_counts)[:-1] / grade_counts.sum()).tolist()
        )
    ]
    top_features_df = (
        training_df.select("text", "level")
        .mapInArrow(_count_features, "feature long, level long, documents long")
        .groupBy("feature")
        .agg(
            (F.greatest(F.lit(0.0), *excess_counts) / F.pow(doc_count + 2, 0.75)).alias(
                "merit"
            )
        )
        .filter(F.col("merit") > 0)
        .orderBy(F.desc("merit"), "feature")
        .limit(count)
    )
    return np.sort(top_features_df.toArrow()["feature"].to_numpy().view(np.uint64))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
            feature_row_pairs = _deduplicate_sorted(
                _extract_features(batch["text"][row_slice])
            )
            levels = batch["level"][row_slice].to_numpy()[
                (feature_row_pairs & _LOW_BITS_MASK).astype(np.intp)
            ]
            feature_level_pairs, counts = np.unique(
                feature_row_pairs & ~_LOW_BITS_MASK | levels.view(np.uint64),
                return_counts=True,
            )
            features, levels = (
                (feature_level_pairs & mask).view(np.int64)
                for mask in (~_LOW_BITS_MASK, _LOW_BITS_MASK)
            )
            yield pa.record_batch(
                {"feature": features, "level": levels, "documents": counts}
            )


def _lookup_known_features(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (row index, feature index) pairs for the ``vocabulary`` features found."""
    prefilter = np.zeros(2 ** (64 - int(_PREFILTER_SHIFT)), bool)
    prefilter[vocabulary >> _PREFILTER_SHIFT] = True
    num_features = max(1, len(vocabulary))
    flat_indices = [np.zeros(0, np.int64)]
    for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
        feature_row_pairs = _extract_features(texts[row_slice])
        feature_row_pairs = feature_row_pairs[
            prefilter[(feature_row_pairs >> _PREFILTER_SHIFT).view(np.int64)]
        ]
        feature_indices = (
            np.searchsorted(vocabulary, feature_row_pairs & ~_LOW_BITS_MASK)
            % num_features
        )
        is_known = vocabulary[feature_indices] == feature_row_pairs & ~_LOW_BITS_MASK
        row_indices = row_slice.start + (
            feature_row_pairs[is_known] & _LOW_BITS_MASK
        ).view(np.int64)
        flat_indices.append(
            _deduplicate_sorted(row_indices * num_features + feature_indices[is_known])
        )
    return np.divmod(np.concatenate(flat_indices), num_features)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return the hash of every word and stem, with its row index packed into the lower bits.

    Words are lower-cased runs of letters and digits. A word's hash is computed from its length, its
    first 16 bytes and its last 8 bytes.
    """
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pN\pM]", " ")
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(cleaned).cast(pa.string()), " " * 16, ""
    )
    data, offsets = utf8_bytes(padded)
    starts, ends = (
        np.flatnonzero(np.diff(_IS_WORD_BYTE[data], prepend=False)).reshape(-1, 2).T
    )
    lengths = ends - starts
    row_indices = np.arange(len(texts), dtype=np.uint64).repeat(
        np.diff(np.searchsorted(starts, offsets))
    )

    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    head = uint64_windows[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
    middle = uint64_windows[starts + 8] & _PREFIX_MASKS[np.clip(lengths - 8, 0, 8)]
    tail = np.where(lengths > 16, uint64_windows[ends - 8], 0) + lengths.astype(
        np.uint64
    )
    hashes = [
        _mix64(head + _mix64(middle + _mix64(tail))) & ~_LOW_BITS_MASK | row_indices
    ]
    for stem_length in STEM_BYTES:
        hashes.append(
            (_mix64(head & _PREFIX_MASKS[stem_length]) & ~_LOW_BITS_MASK | row_indices)[
                lengths >= stem_length
            ]
        )
    return np.concatenate(hashes)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
