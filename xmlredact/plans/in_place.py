"""Mask fields inside the original documents of archives and change nothing else in them.

Documents are not parsed into records and written anew: a parser reports where the text of listed
elements lies, that text is masked, and all other bytes are copied.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable
from typing import BinaryIO
from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import DataFrame, SparkSession

from xmlredact.functions.paths import parse_mask_list
from xmlredact.plans.erasure import survey_archives
from xmlredact.sinks.rewritten import rewrite_archives
from xmlredact.sources import fs as xfs
from xmlredact.sources.documents import byte_encoding, local_name

_PIECE = 1 << 20
_VISIBLE = re.compile("[^ \t\n\v\f\r]")


class TextMasker:
    """Copies a well-formed document in pieces and masks the text of listed elements.

    ``paths`` are steps from the record in lower case.  A reference inside such text is replaced by
    the masked characters that it stands for, unless these are white space only.
    """

    def __init__(self, row_tag: str, paths: Iterable[tuple[str, ...]]):
        self._row_tag, self._paths = row_tag, frozenset(paths)
        self._names: list[str] = []
        self._level, self._listed = None, None  # depth of records; depth of the open listed element
        self._held, self._offset = bytearray(), 0  # bytes not yet written, and where they begin
        self._done, self._at = 0, 0  # bytes of these already put out; start of the current token
        self._cdata = self._reference = self._masked = False
        self._expanded: list[str] = []
        self._out = io.BytesIO()

    def _token(self) -> None:
        """Called at each event: finish the token before it, if the event begins a new one."""
        at = self._parser.CurrentByteIndex - self._offset
        if at == self._at:
            return
        if self._masked:
            self._out.write(self._held[self._done : self._at])
            if self._reference:
                text = "".join(self._expanded)
            else:
                text = _VISIBLE.sub("x", self._held[self._at : at].decode(self._encoding))
            self._out.write(text.encode(self._encoding, "xmlcharrefreplace"))
            self._done, self._masked = at, False
        self._at, self._expanded = at, []
        self._reference = not self._cdata and self._held.startswith(self._ampersand, at)

    def _start(self, name: str, attributes: dict[str, str]) -> None:
        self._token()
        if self._reference:
            self._expanded.append(f"<{name}{''.join(f' {k}={quoteattr(v)}' for k, v in attributes.items())}>")
        depth = len(self._names)
        if depth == 0:
            self._level = {self._row_tag: 0, self._row_tag + "s": 1}.get(local_name(name))
        self._names.append(name.lower() if depth != self._level else local_name(name))
        if self._listed is None and self._level is not None and depth > self._level and self._names[self._level] == self._row_tag:
            if tuple(self._names[self._level + 1 :]) in self._paths:
                self._listed = depth

    def _end(self, name: str) -> None:
        self._token()
        if self._reference:
            self._expanded.append(f"</{name}>")
        self._names.pop()
        if len(self._names) == self._listed:
            self._listed = None

    def _chars(self, data: str) -> None:
        self._token()
        masked = self._listed is not None and _VISIBLE.search(data) is not None
        self._masked |= masked
        if self._reference:
            self._expanded.append(_VISIBLE.sub("x", data) if masked else escape(data, {"\r": "&#13;"}))

    def _cdata_section(self, inside: bool) -> None:
        self._token()
        self._cdata = inside

    def copy(self, source: BinaryIO, target: BinaryIO) -> None:
        data = source.read(_PIECE)
        self._encoding = byte_encoding(data)
        self._ampersand = "&".encode(self._encoding)
        self._parser = parser = expat.ParserCreate()
        parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = self._start, self._end, self._chars
        parser.StartCdataSectionHandler = lambda: self._cdata_section(True)
        parser.EndCdataSectionHandler = lambda: self._cdata_section(False)
        parser.DefaultHandlerExpand = lambda _data: self._token()
        while data:
            self._held += data
            parser.Parse(data, False)
            self._out.write(self._held[self._done : self._at])
            target.write(self._out.getvalue())
            self._out = io.BytesIO()
            del self._held[: self._at]
            self._offset += self._at
            self._done = self._at = 0
            data = source.read(_PIECE)
        parser.Parse(b"", True)
        target.write(self._out.getvalue())
        target.write(self._held[self._done :])


def mask_archives_in_place(spark: SparkSession, landing: str, output: str, staging: str, fields: str | Iterable[str], row_tag: str = "pnr") -> None:
    """Write every archive of ``landing`` into ``output`` with the text of listed elements masked.

    ``fields`` is a mask list: dotted paths from the record, matched ignoring case; unknown ones
    are skipped.  All text inside a listed element is masked, CDATA sections included: each
    character but white space becomes ``x``.  Tags, attributes, comments, line ends and the
    document's encoding stay, and so does what a document type declares.  A second run changes
    nothing.

    Damaged archives, entries with unsafe names and malformed documents are not written; they are
    listed in ``quarantine`` in a new folder below ``staging``.
    """
    paths = [tuple(step.lower() for step in path.steps) for path in parse_mask_list(fields)]
    run_dir = xfs.fresh_dir(staging, "in-place")
    _, _, archives = survey_archives(spark, landing, run_dir, row_tag, "")
    rewrite_archives(archives, output, lambda source, target, _edits: TextMasker(row_tag, paths).copy(source, target))
