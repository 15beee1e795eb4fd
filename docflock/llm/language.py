"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample of labelled documents. Inference classifies every byte of
every text in one pass without a shuffle, then mean-pools the probabilities for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflock.functions.chance import deterministic_uniform
from docflock.llm.adam import Adam
from docflock.llm.batches import slice_by_bytes, utf8_bytes
from docflock.llm.documents import (
    broadcast_if_small,
    materialize_and_release_shuffle,
    limit_arrow_batch_size,
)
from docflock.llm.expressions import bind_once, quoted_col, text_or_empty
from docflock.llm.gru import PAD, ByteGru
from docflock.llm.spelling import SpellingModel, fit_spelling_model

UNDETERMINED = "und"

# Maximum length of the segments that texts are split into, and so the network's context window.
SEGMENT_BYTES = 256

_LETTER = regex.compile(r"\p{L}")
_INFERENCE_BATCH_SIZE = 256
_SLICE_BYTES = 2**22
_EXCERPTS_PER_DOCUMENT = 4
_TRAINING_BYTES = 64
_TRAINING_BATCH_SIZE = 48


@dataclass(frozen=True)
class LanguageModel:
    """The sorted ``languages``, a network with one class per language, and a spelling model."""

    languages: tuple[str, ...]
    network: ByteGru
    spelling: SpellingModel


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 900,
    max_documents: int = 20_000,
    units: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on about ``per_language`` texts per language, up to ``max_documents`` in total.

    Documents are sampled by a hash of their text. Each contributes four segment-length excerpts at
    random offsets, so the sample uses at most 1 KiB per document. Rows with a null language or no
    letters are ignored; if no rows remain, the model has no languages. Increase ``units`` and
    ``steps`` for more than a dozen languages.
    """
    text = F.col("text")
    labelled_docs = docs.select(
        quoted_col(lang_col).cast("string").alias("lang"),
        text_or_empty(text_col).alias("text"),
    ).filter(F.col("lang").isNotNull() & text.rlike(r"\p{L}"))
    candidates = labelled_docs.withColumn("draw", deterministic_uniform(seed, text))
    distinct_count = F.approx_count_distinct("draw").alias("size")
    language_counts = materialize_and_release_shuffle(
        candidates.groupBy("lang").agg(distinct_count), "languages"
    )
    sample = (
        candidates.join(
            broadcast_if_small(language_counts, 64 + F.octet_length("lang")), "lang"
        )
        .withColumn("place", F.col("draw") * F.col("size"))
        .filter(F.col("place") < per_language)
        .select(
            "place",
            "lang",
            bind_once(text.cast("binary"), _sample_excerpts).alias("excerpts"),
        )
        .distinct()
        .orderBy("place", "lang")
        .limit(max_documents)
        .toArrow()
    )
    excerpts = sample["excerpts"].combine_chunks().flatten()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteGru.initial(units, len(languages), rng)
    if len(languages) > 1:
        _train(
            network,
            *utf8_bytes(excerpts),
            labels.repeat(_EXCERPTS_PER_DOCUMENT),
            steps,
            rng,
        )
    texts = [
        b" ".join(doc_excerpts).decode(errors="ignore")
        for doc_excerpts in sample["excerpts"].to_pylist()
    ]
    spelling = fit_spelling_model(pa.array(texts, pa.string()), labels)
    return LanguageModel(tuple(languages), network, spelling)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and its mean probability ``score`` for each input row.

    Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if the
    model has no languages. Ties resolve to the language that sorts first.
    """
    limit_arrow_batch_size(docs.sparkSession)
    prediction = _predict_language(model, text_or_empty(text_col)).alias("verdict")
    return docs.select(quoted_col(id_col).alias("doc_id"), prediction).select(
        "doc_id", "verdict.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score: float = 0.3,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep the rows classified as one of ``languages`` with a score of at least ``min_score``.

    By default all of the model's languages are accepted, and the threshold is low enough to keep a
    short document with a foreign-language header. The score is only relative to the model's
    languages, so a text must also pass the spelling check; very short texts and closely related
    languages may be false positives. A model with no languages rejects only texts without letters.
    """
    if not model.languages:
        return docs.filter(text_or_empty(text_col).rlike(r"\p{L}"))
    limit_arrow_batch_size(docs.sparkSession)
    prediction = _predict_language(model, text_or_empty(text_col))
    allowed_languages = model.languages if languages is None else languages

    @F.arrow_udf("boolean")
    def passes_spelling_check(texts: pa.Array) -> pa.Array:
        return pa.array(model.spelling.accepts(texts))

    is_confident = (prediction.score > 0) & (prediction.score >= min_score)
    return docs.filter(
        prediction.lang_pred.isin(*allowed_languages)
        & is_confident
        & passes_spelling_check(text_or_empty(text_col))
    )


def find_language_spans(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return single-language byte spans as ``doc_id``, ``lang``, ``start_byte`` and ``end_byte``.

    The spans cover each text's UTF-8 bytes without gaps. Null and empty texts produce no rows, and
    the result is empty if the model has no languages.
    """
    span_type = pa.struct(
        {"lang": pa.string(), "start_byte": pa.int64(), "end_byte": pa.int64()}
    )

    @F.arrow_udf("array<struct<lang: string, start_byte: long, end_byte: long>>")
    def predict_spans(texts: pa.Array) -> pa.Array:
        chunks = (texts[row_slice] for row_slice in slice_by_bytes(texts, _SLICE_BYTES))
        return pa.array(
            [spans for chunk in chunks for spans in _iter_language_spans(model, chunk)],
            pa.list_(span_type),
        )

    input_docs = docs if model.languages else docs.limit(0)
    return input_docs.select(
        quoted_col(id_col).alias("doc_id"),
        F.inline(predict_spans(text_or_empty(text_col))),
    )


def _sample_excerpts(data: Column) -> Column:
    num_offsets = F.greatest(F.length(data) - SEGMENT_BYTES, F.lit(0)) + 1
    starts = (
        (deterministic_uniform(n, "draw") * num_offsets).cast("int")
        for n in range(_EXCERPTS_PER_DOCUMENT)
    )
    return F.array(*(F.substring(data, start + 1, SEGMENT_BYTES) for start in starts))


def _build_padded_batch(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Stack slices of ``data`` into a (position, sequence) array, padded to the longest slice."""
    positions = np.arange(lengths.max())[:, None]
    return np.where(
        positions < lengths, data.take(starts + positions, mode="clip"), np.int16(PAD)
    )


def _train(
    network: ByteGru,
    data: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train on random windows, splicing some pairs so the network learns language switches."""
    optimiser = Adam(network, rate=0.03, steps=steps)
    sizes = np.diff(offsets)
    for _ in range(steps):
        batch_indices = rng.integers(len(labels), size=_TRAINING_BATCH_SIZE)
        lengths = np.minimum(sizes[batch_indices], _TRAINING_BYTES)
        starts = offsets[batch_indices] + rng.integers(
            sizes[batch_indices] - lengths + 1
        )
        inputs = _build_padded_batch(data, starts, lengths)
        splice_points = rng.integers(1, 4 * _TRAINING_BYTES, size=_TRAINING_BATCH_SIZE)
        splice_mask = (np.arange(len(inputs))[:, None] >= splice_points) & (
            splice_points < lengths
        )
        optimiser.step(
            network.gradients(
                np.where(splice_mask, np.roll(inputs, 1, axis=1), inputs),
                np.where(
                    splice_mask,
                    np.roll(labels[batch_indices], 1),
                    labels[batch_indices],
                ),
            )
        )


def _predict_segments(
    network: ByteGru, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Split each text into equal segments and run inference in batches of similar length.

    Yields each batch's text indices, segment start offsets, non-padding mask and probabilities.
    """
    sizes = np.diff(offsets)
    segment_counts = -(-sizes // SEGMENT_BYTES)
    text_indices = np.repeat(np.arange(len(sizes)), segment_counts)
    segment_indices = (
        np.arange(len(text_indices))
        - (np.cumsum(segment_counts) - segment_counts)[text_indices]
    )
    starts, ends = (
        offsets[text_indices]
        + sizes[text_indices] * boundary // segment_counts[text_indices]
        for boundary in (segment_indices, segment_indices + 1)
    )
    length_order = np.argsort(ends - starts, kind="stable")
    for batch_start in range(0, len(length_order), _INFERENCE_BATCH_SIZE):
        batch_indices = length_order[batch_start : batch_start + _INFERENCE_BATCH_SIZE]
        inputs = _build_padded_batch(
            data, starts[batch_indices], ends[batch_indices] - starts[batch_indices]
        )
        yield text_indices[batch_indices], starts[
            batch_indices
        ], inputs != PAD, network.probabilities(inputs)


def _mean_pool_probabilities(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    """Return each text's language probabilities, averaged over all its bytes."""
    data, offsets = utf8_bytes(texts)
    totals = np.zeros((len(texts), len(model.languages)))
    for text_indices, _, valid_mask, probabilities in _predict_segments(
        model.network, data, offsets
    ):
        np.add.at(
            totals, text_indices, (probabilities * valid_mask[:, None]).sum(axis=0).T
        )
    return np.minimum(totals / np.maximum(np.diff(offsets), 1)[:, None], 1)


def _iter_language_spans(
    model: LanguageModel, texts: pa.Array
) -> Iterator[list[tuple[str, int, int]]]:
    data, offsets = utf8_bytes(texts)
    labels = np.zeros(len(data), np.int32)
    for _, starts, valid_mask, probabilities in _predict_segments(
        model.network, data, offsets
    ):
        positions = starts + np.arange(len(valid_mask))[:, None]
        labels[positions[valid_mask]] = probabilities.argmax(axis=1)[valid_mask]
    for text_labels in np.split(labels, offsets[1:-1]):
        boundaries = [
            *np.flatnonzero(np.diff(text_labels, prepend=-1)).tolist(),
            len(text_labels),
        ]
        yield [
            (model.languages[text_labels[start]], start, end)
            for start, end in zip(boundaries, boundaries[1:])
        ]


def _predict_language(model: LanguageModel, text: Column) -> Column:
    @F.arrow_udf("lang_pred string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for row_slice in slice_by_bytes(texts, _SLICE_BYTES) if model.languages else ():
            probabilities = _mean_pool_probabilities(model, texts[row_slice])
            has_letter = [
                bool(_LETTER.search(text)) for text in texts[row_slice].to_pylist()
            ]
            predictions[row_slice][has_letter] = np.array(model.languages, object)[
                probabilities.argmax(1)
            ][has_letter]
            scores[row_slice][has_letter] = probabilities.max(1)[has_letter]
        columns = [pa.array(predictions, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict_batch(text)
