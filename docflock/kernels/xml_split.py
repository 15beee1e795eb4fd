"""Parse one split of a post dump with expat.

Split boundaries fall immediately before a ``<row``. The first split is parsed as is, and later
splits are assumed to start directly under the root element. Each split reports its end state:

- ``open``: directly under the root, so the assumption holds for the next split
- ``closed``: after a complete document
- ``cut``: anywhere else, such as inside a comment or a nested element
- ``unsure``: at an end tag that cannot be matched within this split
- ``error``: at a violation of XML 1.0
- ``blank``: the split contains only whitespace

If the DOCTYPE contains declarations, the first split also reports the file's prolog, which must be
prepended to later splits for them to parse correctly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from xml.parsers import expat

import pyarrow as pa

ROW_START = b"<row"

SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "file_name": pa.string(),
        "split_start": pa.int64(),
        "row_no": pa.int64(),
        "post_id": pa.string(),
        "post_type": pa.string(),
        "body": pa.string(),
        "split": pa.struct(
            {
                "state": pa.string(),
                "reason": pa.string(),
                "root": pa.string(),
                "prolog": pa.binary(),
                "n_bytes": pa.int64(),
                "file_size": pa.int64(),
            }
        ),
    }
)

_TRIM_BYTES = bytes(range(0x21))
_END_TAG = re.compile(rb"</([^\s<>]+)\s*>")
_TAG_MISMATCH = expat.errors.codes[expat.errors.XML_ERROR_TAG_MISMATCH]
_BATCH_ROWS = 10_000
_BATCH_CHARACTERS = 2**24


class SplitParser:
    """Streaming parser for one split. ``state`` holds the end state once parsing completes."""

    def __init__(self) -> None:
        self.state = "blank"
        self.reason = None
        self.root = None
        self.n_bytes = 0
        self.prolog = None
        self._head = []
        self._declares = False
        self._depth, self._rows = 0, []
        self._expat = expat.ParserCreate("utf-8")
        self._expat.StartElementHandler = self._enter
        self._expat.EndElementHandler = self._leave
        self._expat.StartDoctypeDeclHandler = self._note_doctype
        if hasattr(self._expat, "SetReparseDeferralEnabled"):
            self._expat.SetReparseDeferralEnabled(False)

    def _enter(self, name: str, attributes: dict) -> None:
        if self._depth == 0:
            self.root = name
            if self._declares:
                self.prolog = b"".join(self._head)[: self._expat.CurrentByteIndex]
        elif self._depth == 1 and name == "row":
            self._rows.append(attributes)
        self._depth += 1

    def _leave(self, name: str) -> None:
        self._depth -= 1

    def _note_doctype(self, name: str, *declarations) -> None:
        self._declares = any(declarations)

    def _feed(self, data: bytes, final: bool = False) -> None:
        if self.reason is None:
            if self.root is None:
                self._head.append(data)
            try:
                self._expat.Parse(data, final)
            except expat.ExpatError as error:
                is_root_mismatch = error.code == _TAG_MISMATCH and self._depth == 1
                self.state = (
                    "unsure" if is_root_mismatch or self.root is None else "error"
                )
                self.reason = str(error)

    def parse(
        self, chunks: Iterable[bytes], is_first: bool, prolog: bytes = b""
    ) -> Iterator[dict]:
        """Yield the attributes of each ``row`` element directly under the root.

        ``chunks`` holds the split's bytes, delimited by ``ROW_START`` with the delimiter removed.
        """
        if is_first:
            chunks = iter(chunks)
            pending = next(chunks)
            self.n_bytes, pending = len(pending), pending.lstrip(_TRIM_BYTES)
        else:
            # If the root element closes in this split, the last end tag gives its name.
            chunks = list(chunks)
            pending = (
                prolog + b"<%s>" % (_END_TAG.findall(chunks[-1]) or [b"posts"])[-1]
            )
        for chunk in chunks:
            self._feed(pending)
            yield from self._rows
            self._rows.clear()
            pending = ROW_START + chunk
            self.n_bytes += len(pending)
        trimmed = pending.rstrip(_TRIM_BYTES)
        if trimmed:
            self._feed(trimmed)
            self._finish(pending[len(trimmed) :])
            yield from self._rows

    def _finish(self, trailing: bytes) -> None:
        if self.reason is not None:
            return
        under_root = self._depth == 1
        self._feed(
            trailing + f"</{self.root}>".encode() if under_root else b"", final=True
        )
        self.state = "cut" if self.reason else "open" if under_root else "closed"
        self.reason = None


def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse rows of (path, file_name, file_size, split_start, piece, prolog) into ``SCHEMA``.

    Each split produces its posts followed by one ``split`` summary row, whose ``row_no`` is the
    post count. The input rows of a split must be contiguous and in order, and may be preceded by a
    row that contains only the file's prolog.
    """
    records = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    rows, n_chars = [], 0
    for (path, split_start), group in groupby(records, key=itemgetter(0, 3)):
        first_record = next(group)
        prolog = first_record[5]
        _, file_name, file_size, _, first_chunk, _ = (
            next(group) if prolog else first_record
        )
        chunks = chain([first_chunk], (record[4] for record in group))
        for row in _parse_split(chunks, file_size, split_start, prolog or b""):
            rows.append((path, file_name, split_start, *row))
            n_chars += len(row[3] or "")
            if len(rows) >= _BATCH_ROWS or n_chars >= _BATCH_CHARACTERS:
                yield pa.record_batch(list(zip(*rows)), schema=SCHEMA)
                rows, n_chars = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=SCHEMA)


def _parse_split(
    chunks: Iterable[bytes], file_size: int | None, split_start: int, prolog: bytes
) -> Iterator[tuple]:
    parser, row_no = SplitParser(), 0
    for row_no, post in enumerate(parser.parse(chunks, split_start == 0, prolog), 1):
        yield row_no, post.get("Id", ""), post.get("PostTypeId", ""), post.get(
            "Body", ""
        ), None
    summary = (
        parser.state,
        parser.reason,
        parser.root,
        parser.prolog,
        parser.n_bytes,
        file_size,
    )
    yield row_no, None, None, None, summary
