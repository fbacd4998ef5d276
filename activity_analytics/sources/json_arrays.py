"""Files that each hold one JSON array, read piece by piece, so that an array may be larger than memory."""

from __future__ import annotations

import hashlib
import io
import json
import posixpath
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_SPACE = re.compile(r"[ \t\r\n]*")


def store_of(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    if address.startswith("file:"):
        address = "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(address)


class _Pieces:
    """The part of a text around the reading position."""

    def __init__(self, text: io.TextIOBase, piece: int):
        self.text, self.piece, self.held, self.at = text, piece, "", 0

    def more(self) -> bool:
        """Read on, at least as much as is still held, so that a long element is scanned a few times only."""
        read = self.text.read(max(self.piece, len(self.held) - self.at))
        self.held, self.at = self.held[self.at :] + read, 0
        return bool(read)

    def mark(self) -> str:
        """The next character that is no white space; an empty text at the end."""
        while True:
            self.at = _SPACE.match(self.held, self.at).end()
            if self.at < len(self.held) or not self.more():
                return self.held[self.at : self.at + 1]


def elements(text: io.TextIOBase, piece: int = 1 << 20) -> Iterator[str]:
    """The text of each element of a JSON array; a text that is no whole array raises an error."""
    scan, pieces = json.JSONDecoder().raw_decode, _Pieces(text, piece)
    if pieces.mark() != "[":
        raise ValueError("the text is no JSON array")
    pieces.at += 1
    if pieces.mark() == "]":
        return
    while True:
        try:
            end = scan(pieces.held, pieces.at)[1]
        except json.JSONDecodeError:
            end = None
        # a number may go on in the next piece
        if end is None or pieces.held[end : end + 1] not in (" ", "\t", "\r", "\n", ",", "]"):
            if pieces.more():
                continue
            raise ValueError("the array is cut short or malformed")
        yield pieces.held[pieces.at : end]
        pieces.at = end
        mark = pieces.mark()
        if mark == "]":
            return
        if mark != ",":
            raise ValueError("the array is cut short or malformed")
        pieces.at += 1
        pieces.mark()


def line_writer(output_dir: str):
    """A task that writes the array of each (path, file_name) as lines below `output_dir`, and tells how many."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = store_of(output_dir)
        for batch in batches:
            for path, name in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                source, place = store_of(path)
                folder = posixpath.join(root, f"file_name={quote(name, safe='')}")
                store.create_dir(folder, recursive=True)
                # named by its source, so that a repeated task replaces its own file
                target, n = posixpath.join(folder, f"{hashlib.sha256(path.encode()).hexdigest()[:16]}.ndjson"), 0
                with source.open_input_stream(place) as raw, store.open_output_stream(target) as out:
                    try:
                        for n, element in enumerate(elements(io.TextIOWrapper(raw, encoding="utf-8", newline="")), 1):
                            out.write((element.replace("\r", " ").replace("\n", " ") + "\n").encode())
                    except ValueError as error:
                        raise ValueError(f"{path}: {error}") from error
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([n], pa.int64())], ["file_name", "n_elements"])

    return write
