"""Detection of credentials by pattern and by sliding-window entropy, in DataFrame functions alone.

Everything happens within a row, so a scan is one pass over the texts and shuffles nothing. Rules
that look for long runs of certain characters share one search of each text for tokens, the long
runs of all their characters together, and then read only those.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflock.llm.expressions import (
    bind_once,
    quoted_col,
    running_totals,
    runs,
    text_or_empty,
)


@dataclass(frozen=True)
class PatternRule:
    """Each leftmost, non-overlapping match is a span if its ``group`` has ``min_chars``.

    A pattern that matches ASCII characters of one class only, and has no anchors or lookarounds,
    can name the inside of that class as ``characters``. It is then searched in tokens alone.
    ``prefilter`` is a cheaper test that holds for every text with a match; others are not searched.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    characters: str = ""
    prefilter: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class EntropyRule:
    """In runs of one character class, the windows that reach ``min_bits`` per character.

    ``characters`` is the inside of a regular expression class. Only ASCII characters count. A run
    in which an expression of ``allow_list`` is found is harmless under this rule alone.
    """

    kind: str
    characters: str
    window: int
    min_bits: float
    allow_list: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not 2 <= self.window <= 127:
            raise ValueError("window must be between 2 and 127")


_KEY_NAME = r"""(password|passwd|secret|token|api_?key)["']?"""


def _may_contain_assignment(text: Column) -> Column:
    """Whether a colon or equals sign follows a key's name, or too many spaces to see past.

    Looking back from the few separators is much cheaper than trying each name at every character.
    """
    separated = text.contains(":") | text.contains("=")
    return separated & text.rlike(rf"[:=](?i)(?<={_KEY_NAME} ?.| {{2}}.)")


PATTERN_RULES = (
    PatternRule(
        "assign",
        rf"""(?i){_KEY_NAME} *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
        prefilter=_may_contain_assignment,
    ),
    PatternRule("access", "AKIA[A-Z0-9]{12,}", min_chars=16, characters="A-Z0-9"),
    PatternRule("hex", "[0-9a-f]{32,}", min_chars=32, characters="0-9a-f"),
)

# Over a short window, a name such as getElementsByTagName is as varied as a key.
_CAMEL_CASE = r"^[a-z]*+(?:[A-Z][a-z]++)++$"

# 24 random characters hold about 3.5 bits each as hexadecimal digits, and 4.25 as Base64. 16 hold
# 3.2 and 3.8, and 3.6 as digits and letters of one case; over 99% of them reach their threshold.
ENTROPY_RULES = (
    EntropyRule("entropy_hex", "0-9a-fA-F", window=24, min_bits=3.0),
    EntropyRule("entropy_hex", "0-9a-fA-F", window=16, min_bits=2.6),
    EntropyRule("entropy_base64", r"A-Za-z0-9+/_\-", window=24, min_bits=4.0),
    EntropyRule(
        "entropy_base64",
        r"A-Za-z0-9+/_\-",
        window=16,
        min_bits=3.3,
        allow_list=(_CAMEL_CASE,),
    ),
    EntropyRule("entropy_base36", "a-z0-9", window=16, min_bits=3.0),
    EntropyRule("entropy_base36", "A-Z0-9", window=16, min_bits=3.0),
)

# Varied but harmless strings: numbers, UUIDs, words and paths in one case, integrity hashes,
# alphabets and placeholders.
ALLOW_LIST = (
    r"^[0-9]+$",
    r"^(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})$",
    r"^([A-Z]?[a-z/_-]+|[A-Z/_-]+)$",
    r"^sha(1|256|384|512)-",
    r"(?i:abcdefghij|0123456789)",
    r"(?i:example|placeholder|changeme|redacted)",
)

_ASCII_SIZE = 128

# Code 0 belongs to no rule's characters.
_PADDING = "\0"

# One slide covers as many windows as a long has bits to mark them in.
_WINDOWS_PER_SLIDE = 64

# Entropy terms are whole multiples of 1 / _SCALE, so no rounding error builds up along a string.
_FIXED_POINT_SCALE = 2**32


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    patterns: Sequence[PatternRule] = PATTERN_RULES,
    entropy: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """One row per input row: ``doc_id`` and ``spans``, an array of ``(kind, start, end)``.

    Offsets count code points from 0, and the end is exclusive. Spans are sorted by start, and ties
    by the order of the rules. High-entropy windows of one kind that touch are merged into one span.
    A candidate string in which an ``allow_list`` expression is found gives no entropy span; spans
    found by pattern are never suppressed. Null and empty texts have no spans.
    """
    if not patterns and not entropy:
        raise ValueError("at least one rule is needed")
    text = F.col("text")

    def token_spans(tokens: Column) -> Column:
        found = [
            _label_spans(
                _search_tokens(tokens, partial(_find_pattern_spans, rule=rule)),
                order,
                rule.kind,
            )
            for order, rule in enumerate(patterns)
            if rule.characters
        ]
        for order, kind in enumerate(
            dict.fromkeys(rule.kind for rule in entropy), len(patterns)
        ):
            own = [
                _search_tokens(
                    tokens,
                    partial(_find_entropy_spans, rule=rule, allow_list=allow_list),
                )
                for rule in entropy
                if rule.kind == kind
            ]
            found.append(
                _label_spans(bind_once(F.concat(*own), _merge_spans), order, kind)
            )
        return F.when(F.size(tokens) > 0, F.concat(*found)).otherwise(F.array())

    labelled = [
        _label_spans(_find_pattern_spans(text, rule), order, rule.kind)
        for order, rule in enumerate(patterns)
        if not rule.characters
    ]
    token_patterns = [rule for rule in patterns if rule.characters]
    if token_patterns or entropy:
        labelled.append(
            bind_once(
                _extract_candidate_tokens(text, token_patterns, entropy, allow_list),
                token_spans,
            )
        )
    spans = F.transform(
        F.sort_array(F.concat(*labelled)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    texts = docs.select(
        quoted_col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    return texts.select("doc_id", spans.alias("spans"))


def _label_spans(spans: Column, order: int, kind: str) -> Column:
    return F.transform(
        spans,
        lambda span: F.struct(
            span.start.alias("start"),
            F.lit(order).alias("order"),
            F.lit(kind).alias("kind"),
            span.end.alias("end"),
        ),
    )


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _merge_spans(spans: Column) -> Column:
    """Merge the spans that touch. With starts and ends sorted apart, a gap shows between them."""

    def edges(sides: Column) -> Column:
        def gap(end: Column, start: Column) -> Column:
            return F.coalesce(end < start, F.lit(True))

        return F.zip_with(
            F.filter(sides[0], lambda start, i: gap(F.get(sides[1], i - 1), start)),
            F.filter(sides[1], lambda end, i: gap(end, F.get(sides[0], i + 1))),
            _make_span,
        )

    return bind_once(
        F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"])), edges
    )


def _ascii_class(*classes: str) -> Column:
    """A constant regular expression for the ASCII characters that are in any of the classes.

    It lists them one by one, because Java looks those up in a table but tries ranges in turn.
    """
    every = F.lit("".join(map(chr, range(1, _ASCII_SIZE))))
    member = F.lit("|".join(f"[{characters}]" for characters in classes))
    members = F.array_join(F.regexp_extract_all(every, member, 0), "")
    listed = F.format_string("[%s]", F.regexp_replace(members, r"\W", r"\\$0"))
    return F.when(members != "", listed).otherwise(r"[^\s\S]")


def _candidate_pattern(rule: EntropyRule) -> Column:
    return F.format_string("%s{%d,}", _ascii_class(rule.characters), F.lit(rule.window))


def _find_matches(
    text: Column, pattern: Column, needed: Callable[[Column], Column]
) -> Column:
    """Each match as ``(start, value)``, placed by the lengths of the gaps and matches before it.

    Placing takes a second search, so none is returned unless the array of values is ``needed``.
    """

    def place(values: Column) -> Column:
        steps = bind_once(
            F.split(text, pattern),
            lambda gaps: F.transform(
                values, lambda value, i: F.length(gaps[i]) + F.length(value)
            ),
        )
        ends = running_totals(steps, F.lit(0), lambda a, b: a + b, chunk=64)
        placed = F.zip_with(
            values,
            F.slice(ends, 2, F.size(values)),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"), value.alias("value")
            ),
        )
        return F.when(needed(values), placed).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, pattern, 0), place)


def _extract_candidate_tokens(
    text: Column,
    patterns: Sequence[PatternRule],
    entropy: Sequence[EntropyRule],
    allow_list: Sequence[str],
) -> Column:
    """The long runs of the rules' characters as ``(start, value)``; none if all are harmless."""

    def suspect(token: Column) -> Column:
        signs = [token.rlike(rule.pattern) for rule in patterns]
        for rule in entropy:
            values = F.regexp_extract_all(token, _candidate_pattern(rule), 0)
            signs.append(_any_suspect(values, rule, allow_list))
        return reduce(operator.or_, signs)

    shortest = min(
        [rule.min_chars for rule in patterns] + [rule.window for rule in entropy]
    )
    member = _ascii_class(*(rule.characters for rule in (*patterns, *entropy)))
    # By matching the character before a run too, a word is not read again from each of its letters.
    pattern = F.format_string("[^%s]%s{%d,}", member, member, F.lit(shortest))
    padded = F.concat(F.lit(_PADDING), text)
    return F.transform(
        _find_matches(padded, pattern, lambda values: F.exists(values, suspect)),
        lambda match: match.withField("value", F.substr(match.value, F.lit(2))),
    )


def _search_tokens(tokens: Column, search: Callable[[Column], Column]) -> Column:
    """The spans that ``search`` finds in the tokens, at their places in the whole text."""

    def spans(token: Column) -> Column:
        return F.transform(
            search(token.value),
            lambda span: _make_span(token.start + span.start, token.start + span.end),
        )

    return F.flatten(F.transform(tokens, spans))


def _find_pattern_spans(text: Column, rule: PatternRule) -> Column:
    def long_enough(matches: Column) -> Column:
        groups = F.when(
            F.size(matches) > 0,
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group),
        ).otherwise(F.array())
        return F.zip_with(
            matches,
            groups,
            lambda match, group: F.when(
                F.length(group) >= rule.min_chars,
                _make_span(match.start, match.start + F.length(match.value)),
            ),
        )

    matches = _find_matches(
        text, F.lit(rule.pattern), lambda values: F.size(values) > 0
    )
    spans = F.array_compact(bind_once(matches, long_enough))
    return (
        F.when(rule.prefilter(text), spans).otherwise(F.array())
        if rule.prefilter
        else spans
    )


def _is_suspect(value: Column, rule: EntropyRule, allow_list: Sequence[str]) -> Column:
    allowed = "|".join(f"(?:{entry})" for entry in (*allow_list, *rule.allow_list))
    return ~value.rlike(allowed) if allowed else F.lit(True)


def _any_suspect(
    values: Column, rule: EntropyRule, allow_list: Sequence[str]
) -> Column:
    return F.exists(values, lambda value: _is_suspect(value, rule, allow_list))


def _find_entropy_spans(
    text: Column, rule: EntropyRule, allow_list: Sequence[str]
) -> Column:
    pattern = _candidate_pattern(rule)
    matches = _find_matches(
        text, pattern, lambda values: _any_suspect(values, rule, allow_list)
    )
    candidates = F.filter(
        matches, lambda match: _is_suspect(match.value, rule, allow_list)
    )
    return F.flatten(
        F.transform(
            candidates, lambda candidate: _find_high_entropy_windows(candidate, rule)
        )
    )


def _find_high_entropy_windows(candidate: Column, rule: EntropyRule) -> Column:
    """Slide a window along one candidate string, and merge the places where entropy is high.

    The tally holds one count byte per character code, and ``mass``, the sum of c * log2(c) over
    those counts. The window's entropy is log2(window) - mass / window, so a step only has to count
    one character in and one out. The window starts out filled with code 0.
    """
    width = rule.window
    terms = [0] + [
        round(count * math.log2(count) * _FIXED_POINT_SCALE)
        for count in range(1, width + 1)
    ]
    term = F.array(*(F.lit(value).cast("long") for value in terms))
    max_mass = (
        round((math.log2(width) - rule.min_bits) * width * _FIXED_POINT_SCALE) + width
    )

    def recount(tally: Column, code: Column, change: int) -> Column:
        return bind_once(
            F.ascii(F.substring(tally.counts, code + 1, 1).cast("string")),
            lambda old: F.struct(
                F.overlay(
                    tally.counts, F.char(old + change).cast("binary"), code + 1, 1
                ).alias("counts"),
                (tally.mass + term[old + change] - term[old]).alias("mass"),
            ),
        )

    def slide(codes: Column, first: Column) -> Column:
        """The starts of the high-entropy windows among the 64 from ``first`` on."""

        def mark(state: Column, tally: Column, last: Column) -> Column:
            number = last - first - width + 1
            bit = F.call_function("shiftleft", F.lit(1).cast("long"), number)
            hot = F.when((number >= 0) & (tally.mass <= max_mass), bit).otherwise(0)
            return F.struct(tally.alias("tally"), state.hot.bitwiseOR(hot).alias("hot"))

        def step(state: Column, last: Column) -> Column:
            leaving = F.when(last - width >= first, codes[last - width]).otherwise(0)
            moved = bind_once(
                recount(state.tally, leaving, -1),
                lambda tally: recount(tally, codes[last], 1),
            )
            return bind_once(moved, lambda tally: mark(state, tally, last))

        def starts(state: Column) -> Column:
            places = F.sequence(first, first + _WINDOWS_PER_SLIDE - 1)
            return F.filter(places, lambda _, number: F.getbit(state.hot, number) == 1)

        counts = F.lit(bytes([width]) + bytes(_ASCII_SIZE - 1))
        tally = F.struct(counts.alias("counts"), term[width].alias("mass"))
        initial = F.struct(tally.alias("tally"), F.lit(0).cast("long").alias("hot"))
        end = F.least(first + _WINDOWS_PER_SLIDE + width - 1, F.size(codes))
        return F.aggregate(F.sequence(first, end - 1), initial, step, starts)

    def hot_starts(codes: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.size(codes) - width, F.lit(_WINDOWS_PER_SLIDE))
        return F.flatten(F.transform(firsts, lambda first: slide(codes, first)))

    characters = F.transform(F.split(candidate.value, ""), lambda char: F.ascii(char))
    return F.transform(
        runs(bind_once(characters, hot_starts), reach=width),
        lambda run: _make_span(
            candidate.start + run["first"], candidate.start + run["last"] + width
        ),
    )
