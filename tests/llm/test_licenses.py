import textwrap

import pytest

from docflock.llm import licenses
from docflock.llm.license_templates import CUE_KEYWORDS, TEMPLATES, LicenseTemplate
from docflock.llm.licenses import scan_licenses
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, make_random_text

MIT_NOTICE = "Released under the MIT License"


def embed_in_comment(text, seed):
    wrapped = textwrap.fill(
        text.upper() if seed % 2 else text, 40, subsequent_indent=" * "
    )
    return f"{make_random_text(seed, seed)} é😀\n/* {wrapped} */ {make_random_text(80, -seed)}"


def test_identifies_every_template_regardless_of_formatting(spark):
    rows = [
        (n, embed_in_comment(template.text, n)) for n, template in enumerate(TEMPLATES)
    ]
    matches_df = scan_licenses(documents(spark, rows + make_edge_case_rows())).filter(
        "saved_bytes > 0"
    )
    expected = [
        (n, template.license, 1.0, "", "") for n, template in enumerate(TEMPLATES)
    ]
    assert_same_rows(matches_df.drop("start", "end", "saved_bytes"), expected)


def test_compression_ranking_matches_exhaustive_search():
    ranked, exhaustive = (
        licenses._LicenseScanner(licenses._ScanConfig(TEMPLATES, CUE_KEYWORDS, 0.8))
        for _ in "ab"
    )
    exhaustive._may_match = lambda counts, template_index: True
    for index, template in enumerate(TEMPLATES):
        words = template.text.split()
        for variant in (
            words,
            [*words[:2], "freely", *words[2:]],
            words[:1] + words[2:],
        ):
            text = embed_in_comment(" ".join(variant), index)
            assert list(ranked.findings(text)) == list(exhaustive.findings(text))


def test_detects_short_notices_in_short_texts_despite_low_compression_gain():
    scanner = licenses._LicenseScanner(
        licenses._ScanConfig(TEMPLATES, CUE_KEYWORDS, 0.8)
    )
    missed = []
    for license_id, notice in (
        template for template in TEMPLATES if len(template.text.split()) < 15
    ):
        for seed in range(160):
            prefix = make_random_text(5 + seed % 16, seed)
            matches = [
                finding[:3] for finding in scanner.findings(f"{prefix}. {notice}.")
            ]
            if matches != [
                (license_id, len(prefix) + 2, len(prefix) + 2 + len(notice))
            ]:
                missed.append((notice, seed))
    assert missed == []


def test_wording_differences_are_reported_or_prevent_match(spark):
    texts = [
        "Licensed under the terms of the GNU General Public Licence, version 3.",
        "Licensed under Apache License, Version 2.0",
        "Licensed under the Apache License, Version 1.1",
        "This is not released under the MIT License.",
        "Released under the WTF License.",
        "A driving license is reserved for those with permission.",
    ]
    matches = (
        scan_licenses(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.license) for row in matches] == [
        (0, "GPL-3.0"),
        (1, "Apache-2.0"),
    ]
    assert sorted(matches[0].added_words.split()) == ["of", "terms", "the"]
    assert (matches[1].missing_words, matches[1].similarity) == (
        "the",
        pytest.approx(12 / 13),
    )


def test_reports_offsets_of_all_notices_in_long_text(spark):
    prefix = f"😀 {make_random_text(30_000, 1)} "
    rows = [(None, prefix + f"{MIT_NOTICE}. " * 150), (1, MIT_NOTICE), (1, MIT_NOTICE)]
    starts = [
        (None, len(prefix) + index * (len(MIT_NOTICE) + 2)) for index in range(150)
    ]
    expected = [
        (n, start, start + len(MIT_NOTICE)) for n, start in [*starts, (1, 0), (1, 0)]
    ]
    matches_df = scan_licenses(documents(spark, rows))
    assert_same_rows(matches_df.select("doc_id", "start", "end"), expected)


def test_custom_templates_require_cue_keyword(spark):
    custom_templates = [LicenseTemplate("House", "For use within the household only")]
    docs = documents(spark, [(1, "Note: for use within the household only!")])
    assert (
        scan_licenses(docs, templates=custom_templates, cues=["household"])
        .first()
        .license
        == "House"
    )
    with pytest.raises(ValueError, match="none of the cues"):
        scan_licenses(docs, templates=custom_templates)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
