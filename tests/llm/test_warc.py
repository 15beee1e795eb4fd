"""The pages and archive corruption in this module are synthetic test data."""

import gzip
import hashlib
import re
import zlib

import pytest
from pyspark.errors import PythonException

from docflock.llm.warc import ArchiveOptions, read_warc, write_warc
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_random_text

SMALL_FILE_OPTIONS = ArchiveOptions(max_file_bytes=6000, shard_bytes=40_000)
COPIED = make_random_text(300, "copied")
AT_LIMIT = "é" * 500
BELOW_LIMIT = "x" * 999
PAGES = [
    *(
        (n, f"http://site.test/{n}", COPIED if n % 3 == 0 else make_random_text(200, n))
        for n in range(-9, 90)
    ),
    *(
        (100 + n, None, html)
        for n, html in enumerate([AT_LIMIT, BELOW_LIMIT, None, ""] * 2)
    ),
    *[(87, "http://site.test/87", COPIED), (3, "http://site.test/3", COPIED)],
    (None, "", COPIED),
    (
        200,
        "http://site.test/é\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n",
    ),
    (2**63 - 1, "http://site.test/long", make_random_text(30_000, "long")),
]


def make_pages_df(spark, rows):
    return documents(spark, rows, "page_id long, url string, html string")


def read_archive_files(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("warc") / "an archive"
    return (
        folder,
        write_warc(
            make_pages_df(spark, PAGES), str(folder), options=SMALL_FILE_OPTIONS
        ).collect(),
    )


def test_round_trip_returns_response_and_revisit_records(spark, archive):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = max(
            n for n, _, other_html in PAGES if other_html == html and n is not None
        )
        is_revisit = len(payload) >= 1000 and page_id != canonical_id
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        digest = hashlib.sha1(payload).hexdigest()
        expected.append(
            (
                page_id,
                *type_and_reference,
                len(payload),
                digest,
                None if is_revisit else payload,
            )
        )
    assert_same_rows(
        read_warc(spark, str(archive[0])).drop("file_name", "url"), expected
    )


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(archive):
    files = read_archive_files(archive[0])
    manifest = sorted(archive[1])
    assert [(e.file_name, e.file_bytes, e.sha256) for e in manifest] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert 1 < len({entry.shard for entry in manifest}) < len(manifest)
    assert all(
        e.file_bytes <= SMALL_FILE_OPTIONS.max_file_bytes or e.n_records == 1
        for e in manifest
    )
    page_ids = re.findall(
        rb"\nPage-ID: (\S+)", gzip.decompress(b"".join(files.values()))
    )
    assert list(map(int, page_ids)) == sorted(
        page[0] for page in PAGES if page[0] is not None
    )
    assert {path.name for path in archive[0].iterdir()} == {*files, "manifest"}


def test_each_record_is_gzip_member_with_unique_id(archive):
    record_types, references = {}, set()
    for record in members(b"".join(read_archive_files(archive[0]).values())):
        header, _, block = record.partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert fields["WARC-Record-ID"] not in record_types
        record_types[fields["WARC-Record-ID"]] = fields["WARC-Type"]
        references.add(fields.get("WARC-Refers-To"))
    assert set(record_types.values()) == {"warcinfo", "response", "revisit"}
    assert {record_types[reference] for reference in references - {None}} == {
        "response"
    }


def test_output_is_byte_identical_regardless_of_order_and_partitioning(
    spark, archive, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 5)
    write_warc(
        make_pages_df(spark, PAGES[::-1]).repartition(3),
        f"{tmp_path}/out",
        options=SMALL_FILE_OPTIONS,
    )
    assert read_archive_files(tmp_path / "out") == read_archive_files(archive[0])


def test_write_rejects_existing_archive_and_leaves_no_output_on_failure(
    spark, archive, tmp_path
):
    pages_df = make_pages_df(spark, PAGES[:2])
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(archive[0]))
    with pytest.raises(PythonException):
        write_warc(
            pages_df, f"{tmp_path}/out", options=ArchiveOptions(compression_level=99)
        )
    assert not (tmp_path / "out").exists()


def test_read_detects_corrupted_payload(spark, tmp_path):
    write_warc(make_pages_df(spark, [(1, None, "the payload")]), f"{tmp_path}/out")
    (warc_path,) = (tmp_path / "out").glob("*.warc.gz")
    warc_path.write_bytes(
        gzip.compress(
            gzip.decompress(warc_path.read_bytes()).replace(b"the p", b"The p")
        )
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_warc(spark, f"{tmp_path}/out").collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), f"{tmp_path}/out").isEmpty()
    assert read_warc(spark, f"{tmp_path}/out").isEmpty()
