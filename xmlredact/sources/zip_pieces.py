"""Pieces of a packed ZIP entry that can be unpacked on their own.

A deflate stream can only be read from its start, unless it was fully flushed on the way.  Large
documents are packed like that, and their archive's directory notes where: in an extra field,
packed size, size and checksum of each piece.  Many tasks can then check or extract one entry.
"""

from __future__ import annotations

import struct
import zipfile
import zlib
from collections.abc import Iterator
from functools import reduce

#: Packed size, size and checksum.
PIECE = "<2QL"
PIECES_FIELD = 0x7870
#: An extra field has less than 64 KB.
MOST_PIECES = 3000
#: Entries of more bytes are read in pieces.
LARGE_ENTRY = 64 << 20
_CHUNK = 1 << 20

#: The generator polynomial of CRC-32, lowest power first.
_CRC_POLYNOMIAL = 0xEDB88320


def _times(a: int, b: int) -> int:
    """Product of two polynomials modulo that of CRC-32; the highest bit stands for 1."""
    product = 0
    for bit in range(31, -1, -1):
        if a >> bit & 1:
            product ^= b
        b = b >> 1 ^ (_CRC_POLYNOMIAL if b & 1 else 0)
    return product


def joined_crc(first: int, second: int, size: int) -> int:
    """CRC-32 of two pieces of data one after the other; ``size`` is that of the second in bytes."""
    shift, power = 1 << 31, 1 << 23  # 1, and x to the eighth
    while size:
        if size & 1:
            shift = _times(shift, power)
        power, size = _times(power, power), size >> 1
    return _times(shift, first) ^ second


def joined(a: tuple[int, int, int], b: tuple[int, int, int]) -> tuple[int, int, int]:
    """Packed size, size and checksum of two pieces one after the other."""
    return a[0] + b[0], a[1] + b[1], joined_crc(a[2], b[2], b[1])


def entry_pieces(info: zipfile.ZipInfo, large: int = LARGE_ENTRY) -> list[dict] | None:
    """Where the pieces of a ``large`` entry begin, packed and unpacked; null if it can only be read as a whole."""
    extra, found = info.extra, []
    while info.file_size > large and len(extra) >= 4:
        field, size = struct.unpack_from("<2H", extra)
        if field == PIECES_FIELD and size % struct.calcsize(PIECE) == 0:
            found = list(struct.iter_unpack(PIECE, extra[4 : 4 + size]))
        extra = extra[4 + size :]
    if not found or reduce(joined, found) != (info.compress_size, info.file_size, info.CRC):
        return None
    pieces, start, place = [], 0, 0
    for packed, size, crc in found:
        pieces.append({"start": start, "packed": packed, "place": place, "size": size, "crc": crc})
        start, place = start + packed, place + size
    return pieces


def unpacked(file, info: zipfile.ZipInfo, piece: dict) -> Iterator[bytes]:
    """The bytes of one piece; raises ``BadZipFile`` if they are not those that were packed."""
    header = file.read_at(30, info.header_offset)
    at = info.header_offset + 30 + sum(struct.unpack("<2H", header[26:])) + piece["start"]
    end, unpacker, size, crc = at + piece["packed"], zlib.decompressobj(-15), 0, 0
    while at < end:
        packed = file.read_at(min(_CHUNK, end - at), at)
        if not packed:
            break
        at += len(packed)
        while packed:
            data = unpacker.decompress(packed, _CHUNK)
            packed = unpacker.unconsumed_tail
            size, crc = size + len(data), zlib.crc32(data, crc)
            yield data
    if (size, crc) != (piece["size"], piece["crc"]):
        raise zipfile.BadZipFile(f"Bad CRC-32 for file {info.filename!r}")
