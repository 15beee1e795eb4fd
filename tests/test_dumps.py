"""Test the dump reader against a whole-file reference parser. Malformed files are synthetic."""

import gzip
import random

import pytest

import docflock
from docflock.sources.dumps import MalformedDumpError, prune_files, records_to_pieces
from tests import odd_tables
from tests.brute_force.dataset import parse_dump
from tests.comparison import assert_same_rows

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
XML_ROWS = "".join(f'<row Id="{n}" Body="é text {n}"/>\n' for n in range(8))
EDGE_CASE_DUMPS = [
    f"<posts>{XML_ROWS}</posts>",
    f"{BOM}<rows>{XML_ROWS}</rows >",
    f"<row>{XML_ROWS}</row>",
    f"<posts>{XML_ROWS}<!--{XML_ROWS}-->{XML_ROWS}</posts>",
    f"<posts><![CDATA[{XML_ROWS}]]>{XML_ROWS}<?skip {XML_ROWS}?></posts>",
    f"<posts><row Id='outer'>{XML_ROWS}</row>{XML_ROWS}</posts>",
    f"<!--{XML_ROWS}--><posts>{XML_ROWS}</posts><!--</other>-->",
    f"<posts>{XML_ROWS}</posts><!--{XML_ROWS}-->",
    f"{' ' * 200}<rows>{XML_ROWS}</rows>\x00 ",
    f'<!DOCTYPE posts [<!ENTITY x "y">]><posts>{XML_ROWS}<row Body="&x;"/></posts>',
    f'<!DOCTYPE posts [<!ATTLIST row Body CDATA "default">]><posts>{XML_ROWS}<row/></posts>',
    f'<!DOCTYPE posts [<!ENTITY x "<row/>">]><posts>{XML_ROWS}&x;<!--{XML_ROWS}--></posts>',
    f'<!DOCTYPE posts SYSTEM "posts.dtd"><posts>{XML_ROWS}<row Body="&x;"/></posts>',
    f"<!DOCTYPE posts><posts>{XML_ROWS}&x;</posts>",
    f'<posts>{XML_ROWS}<row Body="&x;"/></posts>',
    f"<posts>{XML_ROWS}</other>",
    f"<other>{XML_ROWS}</posts>",
    f"<posts>{XML_ROWS}</posts>{XML_ROWS}",
    f"<posts>{XML_ROWS}</posts>{XML_ROWS}</posts>",
    f"<posts>{XML_ROWS}</posts><posts>{XML_ROWS}</posts>",
    "<posts>" + XML_ROWS.replace("\n", "\x01") + "</posts>",
    XML_ROWS,
]


def make_corrupted_dumps(count):
    """Yield valid and edge-case dumps, each with a random insertion, deletion or replacement."""
    rng = random.Random(3)
    insertions = [
        "<",
        "&",
        "<row",
        "<row>",
        "</row>",
        "</posts>",
        "<!--",
        "-->",
        " ",
        "\x02",
        "",
    ]
    for _ in range(count):
        text = rng.choice(EDGE_CASE_DUMPS[:10])
        offset = rng.choice(
            [rng.randrange(len(text)), text.find("\n", rng.randrange(len(text)))]
        )
        yield text[:offset] + rng.choice(insertions) + text[
            offset + rng.choice([0, 0, 1, 30, 999]) :
        ]


@pytest.mark.parametrize("split_bytes", [37, 101, 2**27])
def test_read_posts_matches_whole_file_parse_for_any_split_size(
    spark, tmp_path, configure, split_bytes
):
    xml_by_file = {
        name: text
        for name, text, _ in odd_tables.tables()["dump_files"]
        if len(text) < 500
    }
    xml_by_file |= {
        f"made up {n}.xml": text
        for n, text in enumerate([*EDGE_CASE_DUMPS, *make_corrupted_dumps(120)])
    }
    for name, text in xml_by_file.items():
        (tmp_path / name).write_bytes(text.encode())
    configure("spark.sql.files.maxPartitionBytes", split_bytes)

    dumps = docflock.read_posts(spark, str(tmp_path))

    expected = {name: parse_dump(text) for name, text in xml_by_file.items()}
    assert_same_rows(
        dumps.files.select("file_name", "status", "has_bom"),
        [
            (name, status, xml_by_file[name].startswith(BOM))
            for name, (status, _) in expected.items()
        ],
    )
    assert_same_rows(
        dumps.posts.select("file_name", "row_no", "post_id", "body"),
        [
            (name, row_no, row.get("Id", ""), row.get("Body", ""))
            for name, (_, rows) in expected.items()
            for row_no, row in enumerate(rows, 1)
        ],
    )
    assert all(row.reason for row in dumps.rejected.collect())


@pytest.mark.parametrize(
    "prolog, comment",
    [
        ("", ""),
        ("", '<!-- <row Id="withdrawn"/> -->'),
        ("<!DOCTYPE posts>", ""),
        ('<!DOCTYPE posts [<!ENTITY gap " ">]>', "&gap;"),
    ],
)
def test_large_dump_is_parsed_by_multiple_tasks(
    spark, tmp_path, configure, prolog, comment
):
    text = f"{prolog}<posts>{(XML_ROWS + comment) * 500}</posts>"
    (tmp_path / "large.xml").write_bytes(text.encode())
    configure("spark.sql.files.maxPartitionBytes", 2_000)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    posts_pdf = docflock.read_posts(
        spark,
        str(tmp_path),
        lambda df: df.selectExpr("*", "spark_partition_id() AS task"),
    ).posts.toPandas()
    assert posts_pdf.sort_values("row_no").post_id.tolist() == list("01234567") * 500
    assert posts_pdf.task.value_counts().max() < 3000


def test_special_characters_in_file_names_are_preserved(spark, tmp_path):
    names = [
        "a b+c%20%.xml",
        "[x]{y}*?#.xml",
        "k=v&w;,'.xml",
        "café кино.xml",
        "no extension",
    ]
    for name in names:
        (tmp_path / name).write_bytes(b"<posts><row/></posts>")
    dumps = docflock.read_posts(spark, str(tmp_path))
    assert_same_rows(
        dumps.files.select("file_name", "status"), [(name, "ok") for name in names]
    )
    assert_same_rows(dumps.posts.select("file_name"), [(name,) for name in names])


def test_prune_files_reads_only_files_that_need_reparsing(spark, tmp_path):
    for name in ("a b+%.xml", "c.xml"):
        (tmp_path / name).write_text("<posts/>")
    pieces_df = records_to_pieces(spark.read.text(str(tmp_path)))
    reparse_paths_df = spark.createDataFrame(
        [pieces_df.select("path").orderBy("path").first()]
    )
    # Spark has already listed this file, so deleting it makes any attempt to read it fail.
    (tmp_path / "c.xml").unlink()
    assert [
        row.piece for row in prune_files(pieces_df, reparse_paths_df).collect()
    ] == [b"<posts/>"]


def test_hidden_dumps_are_reported_and_marker_files_are_ignored(spark, tmp_path):
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    for name in ("a.xml", "_b.xml", ".c.xml", "_SUCCESS", ".DS_Store"):
        (data_dir / name).write_text("<posts><row/></posts>")
    statuses_df = docflock.read_posts(spark, str(data_dir)).files.select(
        "file_name", "status"
    )
    assert_same_rows(
        statuses_df, [("a.xml", "ok"), ("_b.xml", "hidden"), (".c.xml", "hidden")]
    )
    with pytest.raises(MalformedDumpError, match="c.xml cannot be read"):
        docflock.ingest_job(spark, str(data_dir), str(tmp_path / "out"), strict=True)


def test_reads_compressed_dumps(spark, tmp_path):
    (tmp_path / "site.xml.gz").write_bytes(gzip.compress(EDGE_CASE_DUMPS[0].encode()))
    documents_df = docflock.to_documents(
        docflock.read_posts(spark, str(tmp_path)).posts
    )
    assert sorted(row.doc_id for row in documents_df.collect()) == [
        f"site--{n}--" for n in range(8)
    ]


def test_strict_mode_raises_with_malformed_file_name_and_writes_no_output(
    spark, tmp_path
):
    (tmp_path / "data").mkdir()
    (tmp_path / "data" / "cut.xml").write_text(EDGE_CASE_DUMPS[0][:-3])
    with pytest.raises(MalformedDumpError, match="cut.xml"):
        docflock.ingest_job(
            spark, str(tmp_path / "data"), str(tmp_path / "out"), strict=True
        )
    assert not (tmp_path / "out").exists()


def test_missing_directory_raises_and_empty_directory_returns_no_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        docflock.read_posts(spark, str(tmp_path / "missing"))
    assert docflock.read_posts(spark, str(tmp_path)).files.isEmpty()
