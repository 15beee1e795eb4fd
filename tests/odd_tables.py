"""Small input tables covering edge cases. All texts, IDs and malformed files are synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2024, 1, 31, 23, 30, tzinfo=timezone.utc)
FILE_NAMES = ["bake.xml", "Rome.v2.xml", "film +%20.xml", "bake.old.xml", "nodot"]
TOPICS = [
    "oven flour yeast dough crust salt, bread".split(),
    "rome senate legion empire consul forum. café".split(),
    "film actor scene camera script кино 🎬".split(),
]
FILLER_WORDS = "the and of Don't THE, a it's with very thing place time people".split()
EDGE_CASE_BODIES = [
    None,
    "",
    " \n\t",
    "<p></p>",
    "the and of",
    " A  b\n\nC. \n",
    "1 < 2 and 3 > 2 <<< x",
    "<a\nhref='x'>t</a> <b\x85>u</b> <i\N{LINE SEPARATOR}>v",
    "x &amp; y\N{NO-BREAK SPACE}z\x0bw\x0cq\rÉCOLE",
    "<p>a</p><p>b</p>",
]

TEXT = pa.string()
LONG = pa.int64()
TIME = pa.timestamp("us", "UTC")
VECTOR = pa.list_(pa.float64())
POST_FIELDS = {"file_name": TEXT, "post_id": TEXT, "post_type": TEXT}
SCHEMAS = {
    "posts": {"post_row": LONG, **POST_FIELDS, "parent_id": TEXT, "created_at": TIME}
    | {"title": TEXT, "tags": TEXT, "body": TEXT},
    "post_feed": {
        "change_id": LONG,
        **POST_FIELDS,
        "body": TEXT,
        "is_deleted": pa.bool_(),
    }
    | {"changed_at": TIME, "logged_at": TIME},
    "dump_files": {"file_name": TEXT, "xml_text": TEXT, "modified_at": TIME},
    "doc_vectors": {"vec_row": LONG, "doc_id": TEXT, "features": VECTOR},
    "centroid_sets": {"set_name": TEXT, "cluster_id": LONG, "centroid": VECTOR},
    "center_lines": {"line_no": LONG, "line_text": TEXT},
    "sweep_lines": {"file_name": TEXT, "line_no": LONG, "line_text": TEXT},
    "documents": {"doc_id": LONG, "text": TEXT},
    "embeddings": {"vec_id": LONG, "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": LONG, "url": TEXT, "html": TEXT},
}


def body(rng, topic):
    vocabulary = TOPICS[topic % 3] * 3 + TOPICS[(topic + 1) % 3] + FILLER_WORDS
    words = rng.choices(vocabulary, k=rng.randint(6, 30))
    return f"<p>{' '.join(words)} word{rng.randint(0, 40)}</p>\n"


def make_topic_vector(rng, topic, width=50):
    return [rng.random() * (3 if dim % 3 == topic % 3 else 1) for dim in range(width)]


def posts(rng):
    rows = []
    for topic, file_name in enumerate(FILE_NAMES):
        for post_id in range(1, 13):
            is_question = post_id <= 4
            tags = (
                rng.choice(["<a><B>", "<b><b><>", "< c >x<d", "", None])
                if is_question
                else None
            )
            parent_id = (
                None if is_question else rng.choice(["1", "1", "2", "01", "99", None])
            )
            created_at = rng.choice(
                [None, *(START_TIME + timedelta(days=d) for d in (0, 1, 20, 100))]
            )
            title = f"title {post_id}" if is_question else None
            post_type = "1" if is_question else "2"
            text = body(rng, topic + (post_id == 12))
            rows.append(
                (
                    file_name,
                    str(post_id),
                    post_type,
                    parent_id,
                    created_at,
                    title,
                    tags,
                    text,
                )
            )
    rows += [
        (FILE_NAMES[1], f"0{n}", "2", "1", START_TIME, None, None, b)
        for n, b in enumerate(EDGE_CASE_BODIES)
    ]
    rows += [rows[5], rows[5], (*rows[14][:-1], body(rng, 2))]
    rows += [
        (FILE_NAMES[0], None, None, None, START_TIME, None, None, text)
        for text in (None, "")
    ]
    rows += [("silent.xml", "1", "1", None, START_TIME, None, None, "the")]
    return [(3 * index + 1, *row) for index, row in enumerate(rows)]


def post_feed(rng):
    rows = []
    for change_id in range(1, 41):
        topic = rng.randrange(3)
        changed_at = START_TIME + timedelta(minutes=90 * (change_id // 2))
        logged_at = changed_at + timedelta(hours=rng.choice([0, 0, 0, 30]))
        post_id = rng.choice(["1", "1", "2", "3", "40", "41", None])
        text = rng.choice(
            [body(rng, rng.choice([topic] * 4 + [topic + 1]))] * 20
            + EDGE_CASE_BODIES[:5]
        )
        is_deleted = rng.random() < 0.25
        rows.append(
            (
                change_id,
                FILE_NAMES[topic],
                post_id,
                "1",
                text,
                is_deleted,
                changed_at,
                logged_at,
            )
        )
    return rows + rows[:3] + rows[:1]


def dump_files(rng):
    def make_rows(topic, post_ids):
        template = "<row Id='{}' PostTypeId=\"{}\"\r\n Body={}/>"
        return [
            template.format(n, 1 if n <= 4 else 2, quoteattr(body(rng, topic)))
            for n in post_ids
        ]

    def make_dump(lines, prolog='<?xml version="1.0" encoding="utf-8"?>\n'):
        return prolog + "<posts>\n" + "\n".join(lines) + "\n</posts>"

    edge_case_rows = [
        '<row Id="8" />',
        '<row Id="007" PostTypeId="1" Body=" a\tb&#xA;&amp;amp; 🎬 "></row>',
        '<!-- <row Id="hidden"/> --><group><row Id="nested"/></group><rows/>',
        '<row Id="8" Body="&lt;p&gt;&lt;/p&gt;"/>',
    ]
    valid_dump = make_dump(make_rows(0, range(1, 10)))
    xml_by_file = {
        "bake.1.xml": valid_dump,
        "bake.2.xml": make_dump(make_rows(0, range(8, 14)) + edge_case_rows, prolog=""),
        "Rome.v2.xml": "\N{ZERO WIDTH NO-BREAK SPACE} \n"
        + make_dump(make_rows(1, range(1, 12)))
        + "\x00\n",
        "film +%20.xml": make_dump(make_rows(2, range(1, 12))).replace("\n", ""),
        "copy.xml": valid_dump,
        "no rows.xml": "<posts/>",
        "cut.xml": valid_dump[:400],
        "unclosed.xml": valid_dump.removesuffix("</posts>"),
        "ampersand.xml": make_dump(['<row Id="1" Body="a & b"/>']),
        "forbidden.xml": make_dump(['<row Id="1" Body="&#x1;"/>']),
        "trailing.xml": valid_dump + "<row",
        "plain.xml": "try again later",
        "empty.xml": "",
        "blank.xml": "\N{ZERO WIDTH NO-BREAK SPACE} \n",
    }
    return [
        (*item, START_TIME + timedelta(hours=rng.randint(0, 99)))
        for item in xml_by_file.items()
    ]


def doc_vectors(rng):
    rows = [
        (
            f"{file_name.split('.')[0]}--{n}--{1 if n <= 4 else 2}",
            make_topic_vector(rng, topic + n // 9),
        )
        for topic, file_name in enumerate(FILE_NAMES)
        for n in range(1 + 3 * (topic == 3), 17)
    ]
    base_vector = rows[7][1]
    rows += [(f"copy--{n}--2", base_vector) for n in range(8)]
    rows += [("lonely", [4 * x for x in base_vector]), ("zero--1--1", [0.0] * 50)]
    rows += [
        ("negative--1--1", [-x for x in base_vector]),
        ("spike--1--1", [9.0] + [0.0] * 49),
    ]
    invalid_vectors = [None, [], base_vector[:49], base_vector + [1.0]]
    invalid_vectors += [
        [value, *base_vector[1:]] for value in (None, math.nan, math.inf, -math.inf)
    ]
    rows += [
        ("bake--1--1" if n % 2 else f"flawed--{n}--1", vector)
        for n, vector in enumerate(invalid_vectors)
    ]
    return [(2 * index + 5, *row) for index, row in enumerate(rows)]


def centroid_sets(rng):
    duplicate_centroid = make_topic_vector(rng, 1)
    return [
        *(("medium", n, make_topic_vector(rng, n)) for n in range(4)),
        ("medium", 9, [1.0]),
        ("Edited", -2, [0.0] * 50),
        ("Edited", 3, duplicate_centroid),
        ("Edited", 4, make_topic_vector(rng, 0)),
        ("Edited", 7, duplicate_centroid),
        ("Edited", 11, [-x for x in duplicate_centroid]),
        ("single", 5, [1.0] * 50),
        ("zeros", 2, [0.0] * 50),
        ("zeros", 6, [0.0] * 50),
        ("unusable", 0, [math.nan] * 50),
    ]


def tables():
    rng = random.Random(7)
    a = "bake--1--1"
    b = "Rome--2--1"
    c = "film +%20--1--1"
    seed_lines = [
        c,
        a,
        b,
        a,
        "gone--1--1",
        "",
        "Rome--3--1 ",
        "ROME--4--1",
        "bake--8--2",
    ]
    sweep_lines = [
        f"2|{a},{b}",
        f" +3 | {c} ,\t{b},,{a}, ",
        "3",
        f"5|x|{a},{b},{a}",
        "",
        "2|",
        "0",
        "2.5",
    ]
    extra_sweep_lines = [
        f"two|{a}",
        f"2|{a},gone",
        "99999999999",
        f"-1|{c}",
        f"4|{a},{b},{c},bake--2--1",
        "٣",
    ]
    texts = [body(rng, n) for n in range(30)] + EDGE_CASE_BODIES
    embeddings = [[x - 1 for x in make_topic_vector(rng, n, 64)] for n in range(40)]
    return {
        "posts": posts(rng),
        "post_feed": post_feed(rng),
        "dump_files": dump_files(rng),
        "doc_vectors": doc_vectors(rng),
        "centroid_sets": centroid_sets(rng),
        "center_lines": list(enumerate(seed_lines, 1)),
        "sweep_lines": [("b.txt", n, line) for n, line in enumerate(sweep_lines, 1)]
        + [("A +1.txt", 2 * n, line) for n, line in enumerate(extra_sweep_lines, 1)],
        "documents": list(enumerate(texts)),
        "embeddings": list(
            enumerate([None, [1.0], *embeddings, [0.0] * 64, embeddings[9]])
        ),
        "pages": [
            (n, f"https://example.org/{n}", text) for n, text in enumerate(texts)
        ],
    }


def write(folder, **overrides):
    """Write each table to Parquet in random row order; ``overrides`` replaces a table's rows."""
    for name, rows in (tables() | overrides).items():
        rows = random.Random(1).sample(rows, len(rows))
        records = [dict(zip(SCHEMAS[name], row)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(SCHEMAS[name]))
        pq.write_table(table, f"{folder}/{name}.parquet")
