import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from docflock.llm import bpe
from docflock.operators.sizing import BROADCAST_LIMIT_SETTING
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows

# Contractions, unusual whitespace, combining marks, digits from several scripts, letters and digits
# missing from older Unicode tables, an unassigned code point, and the full and truncated special token.
TEXT_FRAGMENTS = [
    *"the cat It 's 'll 'S ' '' ! ?... 42 \u0663 ½ é e\u0301 日本 😀 _".split(),
    *["<|endoftext|>", "<|endoftext"],
    *" \n\t\r\x0b\x1c\x85\xa0\u180e\u2003\u200b\u2028\ufeff\x00",
    *"\u0870\U0001e4d0\U00016ac1\U0001fae0\u0378",
    *[" "] * 8,
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(bpe.DEFAULT_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def vocabulary(spark):
    return bpe.Vocabulary.load(spark)


@pytest.mark.parametrize(
    "limit", [2**26, 2000, 0], ids=["all-frequent", "some", "none"]
)
def test_encode_matches_reference_tokenizer_and_round_trips(
    spark, configure, library, vocabulary, limit
):
    rng = random.Random(limit)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 40))))
        for n in range(700)
    ] + make_edge_case_rows()
    rows.append((800, "x" * 20_000))
    configure(BROADCAST_LIMIT_SETTING, limit)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)

    result_df = bpe.decode(bpe.encode(documents(spark, rows), vocabulary), vocabulary)

    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, struct.pack(f"<{len(ids)}I", *ids), ids, text or ""))
    assert_same_rows(result_df, expected)


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, library, vocabulary
):
    rng = random.Random(1)
    id_lists = [
        list(range(50_257)),
        [],
        *(rng.choices(range(400), k=400) for _ in range(400)),
    ]
    rows = [
        (n, ids, "old")
        for n, ids in enumerate([*id_lists, None, [None, 64, -1, 10**6]])
    ]
    encoded_df = documents(spark, rows, "doc_id long, ids array<int>, text string")
    texts = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "a",
    ]
    decoded_df = bpe.decode(encoded_df, vocabulary)
    assert set(decoded_df.columns) == set(encoded_df.columns)
    assert_same_rows(
        decoded_df.select("doc_id", "text", "id"),
        [(*t, "id") for t in enumerate(texts)],
    )


def test_word_table_deduplicates_words(spark, vocabulary):
    words_df = spark.createDataFrame(
        [(["a", " a", "a"],), ([],), (["a"],)], "words array<string>"
    )
    expected = [("a", 3, struct.pack("<I", 64)), (" a", 1, struct.pack("<I", 257))]
    assert_same_rows(bpe.build_word_table(words_df, vocabulary), expected)


def test_encode_reuses_exchange_and_scans_input_once(spark, capsys, vocabulary):
    encoded_df = bpe.encode(documents(spark, make_edge_case_rows(50)), vocabulary)
    encoded_df.collect()
    encoded_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert "ReusedExchange" in final_plan and final_plan.count("Scan ExistingRDD") == 1


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.Vocabulary.load(spark, get_tokenizer_path("word_bpe_49k.json"))
