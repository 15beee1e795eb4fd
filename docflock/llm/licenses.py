"""License detection by conditional compression.

A block of text compresses better when zstandard uses a matching template as its raw dictionary.
Templates are aligned with the block word by word, in descending order of bytes saved. A template is
pruned only if it cannot reach the similarity threshold or beat the best match so far.
Spark prefilters the texts by cue keyword, and no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from docflock.llm.expressions import quoted_col, text_or_empty
from docflock.llm.license_templates import (
    CUE_KEYWORDS,
    DISCRIMINATIVE_WORDS,
    TEMPLATES,
    LicenseTemplate,
)

FINDINGS_SCHEMA = pa.schema(
    {
        "license": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "saved_bytes": pa.int32(),
        "similarity": pa.float64(),
        "missing_words": pa.string(),
        "added_words": pa.string(),
    }
)

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_NEGATIONS = {"not", "never"}
_SLACK_WORDS = 4


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: Sequence[str] = CUE_KEYWORDS,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return one row per license statement, with ``doc_id`` and the ``FINDINGS_SCHEMA`` columns.

    ``start`` and ``end`` are code point offsets. ``saved_bytes`` is the template's compression gain
    on the block around the statement. Matching ignores case, punctuation and layout. ``similarity``
    is the Dice coefficient (twice the matched words over the total words on both sides), and the
    missing and added words are listed. A match is rejected if it lacks the template's version
    number, differs in a discriminative word or is negated.

    Overlapping matches are ranked by matched words minus differences, with ties resolved by
    template order. Null and empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    rules = _ScanConfig(tuple(templates), tuple(cues), min_similarity)
    for template in templates:
        if not rules.cue.search(template.text):
            raise ValueError(f"a template of {template.license} holds none of the cues")
    texts = docs.select(
        quoted_col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    schema = StructType([texts.schema["doc_id"], *from_arrow_schema(FINDINGS_SCHEMA)])
    candidates = texts.where(F.col("text").rlike(rules.cue.pattern))
    return candidates.mapInArrow(partial(_scan, rules=rules), schema)


class _ScanConfig(NamedTuple):
    templates: tuple[LicenseTemplate, ...]
    cues: tuple[str, ...]
    min_similarity: float

    @property
    def cue(self) -> re.Pattern:
        return re.compile("(?iu)" + "|".join(map(re.escape, self.cues)))


class _LicenseMatch(NamedTuple):
    """A verified template match. ``first`` and ``last`` are inclusive word indices in the block."""

    merit: int
    template: int
    first: int
    last: int
    saved_bytes: int
    similarity: float
    missing_words: str
    added_words: str

    @property
    def precedence(self) -> tuple[int, int, int]:
        return -self.merit, self.template, self.first


def _normalize_word(word: str) -> str:
    return word.casefold().replace("licenc", "licens")


def _build_compressor(dictionary: bytes | None = None) -> zstandard.ZstdCompressor:
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        window_log=15,
        hash_log=12,
        chain_log=12,
        search_log=4,
        min_match=4,
        strategy=zstandard.STRATEGY_LAZY,
    )
    return zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)


def _words_to_bytes(words: Sequence[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


class _LicenseScanner:
    """Per-task license matcher with an LRU cache of the results for recent blocks."""

    def __init__(self, rules: _ScanConfig):
        self.rules, self.cue = rules, rules.cue
        self.wordings = [
            tuple(map(_normalize_word, _WORD_PATTERN.findall(t.text)))
            for t in rules.templates
        ]
        self.plain = _build_compressor()
        self.primed = [
            _build_compressor(_words_to_bytes(template_words))
            for template_words in self.wordings
        ]
        self.word_counts = [Counter(template_words) for template_words in self.wordings]
        self.longest = 2 * max(map(len, self.wordings), default=1)
        self.reach = _SLACK_WORDS + max(
            map(self._furthest_from_cue, self.wordings), default=0
        )
        self.statements = lru_cache(4096)(self._statements)

    def findings(self, text: str) -> Iterator[tuple]:
        for tokens in self._regions(text):
            words = tuple(_normalize_word(token[0]) for token in tokens)
            matches = [
                match._replace(first=start + match.first, last=start + match.last)
                for start in range(0, max(1, len(words) - self.longest), self.longest)
                for match in self.statements(words[start : start + 2 * self.longest])
            ]
            covered_positions = set()
            for match in sorted(matches, key=lambda candidate: candidate.precedence):
                positions = range(match.first, match.last + 1)
                negations = _NEGATIONS.intersection(
                    words[max(0, match.first - 2) : match.first]
                )
                if covered_positions.isdisjoint(positions):
                    covered_positions.update(positions)
                    if not negations:
                        license_id = self.rules.templates[match.template].license
                        yield license_id, tokens[match.first].start(), tokens[
                            match.last
                        ].end(), *match[4:]

    def _furthest_from_cue(self, words: Sequence[str]) -> int:
        cue_positions = [
            position for position, word in enumerate(words) if self.cue.search(word)
        ]
        distances = (
            min((abs(a - b) for b in cue_positions), default=len(words))
            for a in range(len(words))
        )
        return max(distances, default=0)

    def _regions(self, text: str) -> Iterator[list[re.Match]]:
        """Yield the token spans close enough to a cue keyword to be part of a license statement."""
        tokens = list(_WORD_PATTERN.finditer(text))
        start = 0
        end = 0
        position = 0
        for cue_match in self.cue.finditer(text):
            while (
                position < len(tokens) and tokens[position].end() <= cue_match.start()
            ):
                position += 1
            if position - self.reach > end:
                yield tokens[start:end]
                start = position - self.reach
            end = position + self.reach + 1
        yield tokens[start:end]

    def _savings(self, words: Sequence[str]) -> list[int]:
        block = _words_to_bytes(words)
        baseline_size = len(self.plain.compress(block))
        return [
            baseline_size - len(compressor.compress(block))
            for compressor in self.primed
        ]

    def _statements(self, words: tuple[str, ...]) -> list[_LicenseMatch]:
        """Find the best match in a block, then repeat on the remaining words on each side."""
        matches, pending_ranges = [], [(0, len(words))]
        while pending_ranges:
            start, end = pending_ranges.pop()
            if best_match := self._winner(words[start:end]):
                matches.append(
                    best_match._replace(
                        first=start + best_match.first, last=start + best_match.last
                    )
                )
                pending_ranges += [
                    (start, matches[-1].first),
                    (matches[-1].last + 1, end),
                ]
        return matches

    def _winner(self, words: tuple[str, ...]) -> _LicenseMatch | None:
        if not self.cue.search(" ".join(words)):
            return None
        best_match = None
        savings = self._savings(words)
        block_counts = Counter(words)
        matcher = SequenceMatcher(b=words, autojunk=False)
        for template_idx in sorted(range(len(savings)), key=lambda i: -savings[i]):
            cannot_beat_best = (
                best_match and len(self.wordings[template_idx]) < best_match.merit
            )
            if cannot_beat_best or not self._may_match(block_counts, template_idx):
                continue
            match = self._confirm(matcher, template_idx, savings[template_idx])
            if match and (not best_match or match.precedence < best_match.precedence):
                best_match = match
        return best_match

    def _may_match(self, block_counts: Counter[str], template_idx: int) -> bool:
        """Check whether the bag-of-words upper bound on similarity reaches ``min_similarity``."""
        overlap = (self.word_counts[template_idx] & block_counts).total()
        return (
            2 * overlap / (overlap + len(self.wordings[template_idx]))
            >= self.rules.min_similarity
        )

    def _confirm(
        self, matcher: SequenceMatcher, template_idx: int, saved_bytes: int
    ) -> _LicenseMatch | None:
        """Align a template with the block and validate the word diff of the best-scoring span."""
        template_words = self.wordings[template_idx]
        words = matcher.b
        matcher.set_seq1(template_words)
        current_runs, best_runs, score, best_score = [], [], 0, 0
        for run in matcher.get_matching_blocks()[:-1]:
            score -= (
                run.b - current_runs[-1].b - current_runs[-1].size
                if current_runs
                else 0
            )
            current_runs = [*current_runs, run] if score >= 0 else [run]
            score = max(score, 0) + 2 * run.size
            if score >= best_score:
                best_runs, best_score = current_runs, score
        if not best_runs:
            return None
        first = best_runs[0].b
        last = best_runs[-1].b + best_runs[-1].size - 1
        alignment = {run.a + i: run.b + i for run in best_runs for i in range(run.size)}
        missing = [
            word
            for position, word in enumerate(template_words)
            if position not in alignment
        ]
        added = [
            words[position]
            for position in sorted({*range(first, last)} - {*alignment.values()})
        ]
        similarity = (
            2 * len(alignment) / (2 * len(alignment) + len(missing) + len(added))
        )
        if (
            similarity < self.rules.min_similarity
            or DISCRIMINATIVE_WORDS.intersection(missing + added)
            or any(word[0].isdigit() for word in missing)
        ):
            return None
        match_score = len(alignment) - len(missing) - len(added)
        differences = " ".join(missing), " ".join(added)
        return _LicenseMatch(
            match_score,
            template_idx,
            first,
            last,
            saved_bytes,
            similarity,
            *differences,
        )


def _scan(
    batches: Iterator[pa.RecordBatch], rules: _ScanConfig
) -> Iterator[pa.RecordBatch]:
    scanner = None
    for batch in batches:
        scanner = scanner or _LicenseScanner(rules)
        row_indices, findings = [], []
        for row_idx, text in enumerate(batch["text"]):
            for finding in scanner.findings(text.as_py()):
                row_indices.append(row_idx)
                findings.append(dict(zip(FINDINGS_SCHEMA.names, finding)))
        doc_ids = batch["doc_id"].take(pa.array(row_indices, pa.int32()))
        yield pa.RecordBatch.from_pylist(findings, FINDINGS_SCHEMA).add_column(
            0, "doc_id", doc_ids
        )
