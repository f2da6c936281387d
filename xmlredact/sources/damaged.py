"""Reading what is left of damaged archives and malformed documents.

A damaged archive has no directory to trust, so its entries are found from the file's start, each by
the header before its data.  Both are read in pieces.
"""

from __future__ import annotations

import codecs
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple
from xml.parsers import expat

from xmlredact.sources.documents import byte_encoding

_PIECE = 1 << 18
_HEADER = "<4s5H3I2H"
_DESCRIPTOR = b"PK\x07\x08"
_STORED, _DEFLATED = 0, 8


class LocalEntry(NamedTuple):
    """An entry of an archive; ``size`` counts its compressed bytes, as far as the file holds them."""

    name: str
    start: int
    size: int
    method: int
    intact: bool


def entry_pieces(f: BinaryIO, start: int, size: int | None, method: int) -> Iterator[tuple[bytes, int]]:
    """Decompressed pieces of an entry, each with the place in the file up to which it reaches."""
    f.seek(start)
    at, inflate = start, zlib.decompressobj(-15) if method == _DEFLATED else None
    while data := f.read(_PIECE if size is None else min(_PIECE, start + size - at)):
        at += len(data)
        if inflate is None:
            yield data, at
        else:
            yield inflate.decompress(data), at - len(inflate.unused_data)
            if inflate.eof:
                return


def _stored_size(f: BinaryIO, start: int) -> int | None:
    """Bytes of a stored entry whose size stands only behind its data; none if that is cut off."""
    tail, at = b"", start
    f.seek(start)
    while data := f.read(_PIECE):
        tail += data
        found = tail.find(_DESCRIPTOR)
        while 0 <= found <= len(tail) - 16:
            if found + at - start == int.from_bytes(tail[found + 8 : found + 12], "little"):
                return found + at - start
            found = tail.find(_DESCRIPTOR, found + 1)
        at += max(len(tail) - 16, 0)
        tail = tail[-16:]
    return None


def local_entries(f: BinaryIO) -> Iterator[LocalEntry]:
    """Entries from the file's start on, up to where it breaks off or holds no further entry.

    One is ``intact`` if its checksum is right, or if the file ends inside of it.
    """
    at, length = 0, struct.calcsize(_HEADER)
    f.seek(0, 2)
    total = f.tell()
    while True:
        f.seek(at)
        header = f.read(length)
        if len(header) < length or not header.startswith(b"PK\x03\x04"):
            return
        _, _, flags, method, _, _, checksum, size, full, name_length, extra_length = struct.unpack(_HEADER, header)
        name = f.read(name_length).decode("utf-8" if flags & 0x800 else "cp437", "replace")
        extra = f.read(extra_length)
        start = at + length + name_length + extra_length
        if start > total:
            return
        if size == 0xFFFFFFFF and extra[:2] == b"\x01\x00":
            size = int.from_bytes(extra[12:20] if full == 0xFFFFFFFF else extra[4:12], "little")
        behind = bool(flags & 8)  # checksum and size follow the data
        if behind:
            size = _stored_size(f, start) if method == _STORED else None
        found, end, sound = 0, start, method in (_STORED, _DEFLATED) and not flags & 1
        try:
            for piece, end in entry_pieces(f, start, size, method):
                found = zlib.crc32(piece, found)
        except zlib.error:
            sound = False
        if behind:
            f.seek(end)
            after = f.read(26)
            lengths = (16, 24) if after.startswith(_DESCRIPTOR) else (12, 20)
            step = next((n for n in lengths if after[n : n + 2] == b"PK"), None)
            complete, following = step is not None, end + (step or 0)
            checksum = int.from_bytes(after[4:8] if lengths[0] == 16 else after[:4], "little")
        else:
            following = start + size
            complete = following <= total
        yield LocalEntry(name, start, end - start, method, sound and (found == checksum or not complete))
        if not complete:
            return
        at = following


def decoded(pieces: Iterable[bytes]) -> Iterator[str]:
    """The text of a document; bytes that are not valid in its encoding become a lone surrogate."""
    codecs.register_error("mark-damage", lambda error: ("\udcff", error.end))
    decoder = None
    for piece in pieces:
        if decoder is None and piece:
            try:
                decoder = codecs.getincrementaldecoder(byte_encoding(piece))("mark-damage")
            except LookupError:
                return
        if piece:
            yield decoder.decode(piece)


def _well_formed(text: str) -> bool:
    try:
        expat.ParserCreate("utf-8").Parse(text.encode("utf-8"), True)
    except (expat.ExpatError, ValueError):  # the latter for a lone surrogate
        return False
    return True


def _passed(text: str, opened: re.Match) -> int | None:
    """Where a comment or CDATA section ends; right behind its start if it is damaged, none if unknown yet."""
    if opened[0] == "<!--":
        stop = text.find("--", opened.end())
        if stop < 0 or len(text) < stop + 3:
            return None
        return stop + 3 if text[stop + 2] == ">" else opened.end()
    stop = text.find("]]>", opened.end())
    again = text.find("<![CDATA[", opened.end(), stop if stop >= 0 else len(text))
    if again >= 0:
        return opened.end()
    return None if stop < 0 else stop + 3


def whole_records(pieces: Iterable[str], row_tag: str) -> Iterator[str]:
    """Records of a damaged document that are well-formed by themselves, in order.

    A record reaches from a start tag to the next end tag of that name.  Tags in comments and CDATA
    sections don't count.  Only the text from an open record on is held.
    """
    attributes = r"""(?:\s(?:[^<>"']|"[^<"]*"|'[^<']*')*)?"""
    token = re.compile(rf"<!--|<!\[CDATA\[|<(/?)(?:[^\s<>/:]+:)?{re.escape(row_tag)}{attributes}(?<!/)>")
    held, at, start = "", 0, None
    final = False
    pieces = iter(pieces)
    while not final:
        piece = next(pieces, None)
        final = piece is None
        keep = at if start is None else start
        held, at, start = held[keep:] + (piece or ""), at - keep, None if start is None else 0
        while found := token.search(held, at):
            if found[1] is None:
                stop = _passed(held, found)
                if stop is None and not final:
                    at = found.start()
                    break
                at = stop or found.end()
            else:
                at = found.end()
                if not found[1]:
                    start = found.start()
                elif start is not None:
                    if _well_formed(held[start:at]):
                        yield held[start:at]
                    start = None
        else:
            last = held.rfind("<", at)  # a tag may go on in the next piece
            at = last if last >= 0 else len(held)
