"""Column expressions for document ids, HTML cleanup and tokenization."""

from __future__ import annotations

from functools import cache

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

ID_SEPARATOR = "--"

# Characters trimmed from configuration fields and from both ends of a dump.
TRIM_CHARS = "".join(map(chr, range(0x21)))

# Token delimiters: space, tab, LF, VT, FF and CR.
TOKEN_SEPARATORS = " \t\n\x0b\x0c\r"

# Matches a sequence of letters with an optional inner apostrophe.
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*+(?:'\p{L}++)?"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def trim_blanks(text: Column | str) -> Column:
    return F.btrim(text, F.lit(TRIM_CHARS))


def extract_file_name(uri: Column | str) -> Column:
    """Return the percent-decoded last segment of a file URI, preserving plus signs."""
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def extract_site_from_file_name(file_name: Column | str) -> Column:
    """Return a dump's site, which is its file name up to the first dot."""
    return F.substring_index(file_name, ".", 1)


def extract_site_from_doc_id(doc_id: Column | str) -> Column:
    return F.substring_index(doc_id, ID_SEPARATOR, 1)


def build_document_id(
    site: Column | str, post_id: Column | str, post_type: Column | str
) -> Column:
    """Build ``site--post_id--post_type``, treating null parts as empty strings."""
    return F.concat_ws(
        ID_SEPARATOR,
        null_to_empty(site),
        null_to_empty(post_id),
        null_to_empty(post_type),
    )


def without_tags(html: Column | str) -> Column:
    """Strip HTML tags by removing each non-greedy ``<...>`` match within a single line.

    Lines end at LF, CR, U+0085, U+2028 and U+2029. An unclosed tag is also matched and written back
    unchanged, which keeps the scan linear on long lines with many unmatched ``<`` characters.
    """
    return F.regexp_replace(html, "<(?:.*?>|(?<=(<))(.*+))", "$1$2")


def tokens(text: Column) -> Column:
    """Lowercase ``text`` and split it on each separator character.

    Leading and consecutive separators produce empty tokens; trailing ones do not. An empty string
    yields one empty token, and a string containing only separators yields none.
    """
    trimmed = F.rtrim(text, F.lit(TOKEN_SEPARATORS))
    return F.when(text.rlike(r"\A\s++\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.lower(trimmed), r"\s")
    )


def words(text: Column) -> Column:
    """Extract lowercase words from ``text``. Unlike ``tokens``, drop punctuation and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


@cache
def stop_words() -> tuple[str, ...]:
    """Return Spark's default English stop words."""
    return tuple(StopWordsRemover.loadDefaultStopWords("english"))


def _format_stop_words_sql() -> str:
    return ", ".join("'" + word.replace("'", r"\'") + "'" for word in stop_words())


def is_stop_word(column: str) -> Column:
    return F.expr(f"`{column}` IN ({_format_stop_words_sql()})")


def without_stop_words(column: str) -> Column:
    """Remove stop words from an array of lowercase tokens, preserving order and duplicates."""
    return F.expr(
        f"filter(`{column}`, token -> token NOT IN ({_format_stop_words_sql()}))"
    )


def extract_tag_names(tags: Column | str) -> Column:
    """Extract the distinct lowercase names from a tag string such as ``<one><two>``."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(null_to_empty(tags)), F.lit("<([^<>]+)>"), 1)
    )
