"""Use byte trigrams to check whether a text's spelling matches any language in a training sample.

A classifier distributes probability only over the languages it was trained on, so it can be highly
confident about a text in none of them. The rate of out-of-vocabulary (OOV) trigrams identifies such
out-of-distribution texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docflock.llm.batches import slice_by_bytes, utf8_bytes

# A trigram is in the vocabulary if it occurs in more than this fraction of any one language's texts.
_MIN_TRIGRAM_FREQUENCY = 0.01

# The maximum OOV rate is twice this quantile of the OOV rates of a language's held-out texts.
_TOLERANCE_QUANTILE = 0.99

# A few rare words skew the OOV rate of a short text, so a text with n trigrams gets an extra margin
# of _NOISE_MARGIN / sqrt(n).
_NOISE_MARGIN = 2

_SLICE_BYTES = 2**18
_LETTER_LOOKUP = np.array(
    [code * (code > 127 or chr(code).isalpha()) for code in range(256)], np.int32
)


@dataclass(frozen=True)
class SpellingModel:
    """A trigram vocabulary (``familiar``) and the maximum OOV rate for long texts (``tolerated``)."""

    familiar: np.ndarray
    tolerated: float

    def accepts(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts that could be in a training language or a mixture of them."""
        in_vocabulary = np.zeros(2**24, bool)
        accepted = np.zeros(len(texts), bool)
        in_vocabulary[self.familiar] = True
        for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
            row_indices, trigrams = _extract_trigrams(texts[row_slice])
            trigram_counts = np.bincount(
                row_indices, minlength=row_slice.stop - row_slice.start
            )
            oov_counts = np.bincount(
                row_indices[~in_vocabulary[trigrams]], minlength=len(trigram_counts)
            )
            accepted[row_slice] = (
                oov_counts
                <= self.tolerated * trigram_counts
                + _NOISE_MARGIN * np.sqrt(trigram_counts)
            )
        return accepted


def fit_spelling_model(texts: pa.Array, labels: np.ndarray) -> SpellingModel:
    """Learn each language's trigrams and calibrate the maximum OOV rate by leave-one-out scoring."""
    vocabulary = np.zeros(0, np.int64)
    max_oov_rate = 0.0
    for label in np.unique(labels):
        language_texts = texts.filter(labels == label)
        row_indices, trigrams = _extract_trigrams(language_texts)
        distinct_trigrams, trigram_indices = np.unique(trigrams, return_inverse=True)
        doc_counts = np.bincount(
            np.unique(trigram_indices * len(language_texts) + row_indices)
            // len(language_texts)
        )
        vocabulary = np.union1d(
            vocabulary,
            distinct_trigrams[
                doc_counts > _MIN_TRIGRAM_FREQUENCY * len(language_texts)
            ],
        )
        is_oov = doc_counts[trigram_indices] - 1 <= _MIN_TRIGRAM_FREQUENCY * (
            len(language_texts) - 1
        )
        trigram_counts = np.maximum(
            np.bincount(row_indices, minlength=len(language_texts)), 1
        )
        oov_rates = (
            np.bincount(row_indices[is_oov], minlength=len(language_texts))
            / trigram_counts
        )
        max_oov_rate = max(
            max_oov_rate, 2 * float(np.quantile(oov_rates, _TOLERANCE_QUANTILE))
        )
    return SpellingModel(vocabulary, max_oov_rate)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and lower-cased, integer-packed trigram centred on each byte of a word."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    letter_bytes = _LETTER_LOOKUP[data]
    trigrams = letter_bytes << 8
    is_same_row = row_indices[1:] == row_indices[:-1]
    trigrams[1:] |= (letter_bytes[:-1] * is_same_row) << 16
    trigrams[:-1] |= letter_bytes[1:] * is_same_row
    return row_indices[letter_bytes > 0], trigrams[letter_bytes > 0]
