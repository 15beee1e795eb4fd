import math

import pytest
from pyspark.sql import functions as F

import docflock
from docflock.functions.text import tokens, without_tags
from docflock.plans.vectorize import MAX_DENSE_WIDTH

TEXTS = ["The film film\n", "Rome film\n", "An oven\n\noven\n", ""]


def evaluate_column_function(spark, column_fn, values):
    df = spark.createDataFrame([(value,) for value in values], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_strips_single_line_html_tags_without_decoding_entities(spark):
    expected = {
        "<p>a</p><p>b</p>": "ab",
        "1 < 2 and 3 > 2": "1  2",
        "<a\nhref='x'>t</a>": "<a\nhref='x'>t",
        "<p>x &amp; y</p>\n": "x &amp; y\n",
        "a <<b> c <$1\\": "a  c <$1\\",
        "<\x85><\r><\N{PARAGRAPH SEPARATOR}><\x0b>": "<\x85><\r><\N{PARAGRAPH SEPARATOR}>",
    }
    assert evaluate_column_function(spark, without_tags, expected) == expected


def test_tag_stripping_preserves_long_line_of_unclosed_angle_brackets(spark):
    text = "< " * 500_000
    assert evaluate_column_function(spark, without_tags, [text]) == {text: text}


def test_tokenizer_drops_only_trailing_empty_tokens(spark):
    expected = {
        "The cat, the hat.": ["the", "cat,", "the", "hat."],
        " A  b\n\nC. \n": ["", "a", "", "b", "", "c."],
        "": [""],
        "\n": [],
        "É\N{NO-BREAK SPACE}x\x0by\x0c": ["é\N{NO-BREAK SPACE}x", "y"],
    }
    assert evaluate_column_function(spark, tokens, expected) == expected


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, content string")


def test_vectorize_multiplies_term_frequency_by_smoothed_idf(documents):
    common_idf = math.log(5 / 3)
    rare_idf = math.log(5 / 2)
    expected = [
        {3: 2 * common_idf},
        {3: common_idf, 25: rare_idf},
        {22: common_idf, 42: 2 * rare_idf},
        {22: common_idf},
    ]
    for doc_id, features in docflock.vectorize(documents).vectors.collect():
        assert features == pytest.approx(
            [expected[doc_id].get(dim, 0) for dim in range(50)]
        )


def test_vectors_are_sparse_above_max_dense_width(documents):
    vectors_df = docflock.vectorize(documents, MAX_DENSE_WIDTH + 1).vectors.orderBy(
        "doc_id"
    )
    assert [len(row.features) for row in vectors_df.collect()] == [1, 2, 2, 1]


def test_idf_weights_round_trip_and_reject_width_mismatch(spark, documents, tmp_path):
    weights = docflock.vectorize(documents).weights
    path = str(tmp_path / "weights")
    weights.save(spark, path)
    assert docflock.IdfWeights.load(spark, path).idf.tolist() == weights.idf.tolist()
    for width in (49, 51):
        with pytest.raises(ValueError, match=f"width {width}"):
            docflock.IdfWeights.load(spark, path, width)
    with pytest.raises(FileExistsError):
        weights.save(spark, path)


@pytest.mark.parametrize("width", [2, 200])
def test_cosine_distance_is_null_for_zero_vector(spark, width):
    padding = [0.0] * (width - 2)
    other_vectors = [[2.0, 0.0], [0.0, 3.0], [-1.0, 0.0], [0.0, 0.0]]
    pairs_df = spark.createDataFrame(
        [([1.0, 0.0] + padding, b + padding) for b in other_vectors], ["a", "b"]
    )
    distances = pairs_df.select(docflock.cosine_distance("a", "b", width)).collect()
    assert [row[0] for row in distances] == [0.0, 1.0, 2.0, None]
