"""Finding the members of a ZIP file from its directory, without unpacking anything."""

from __future__ import annotations

import struct
from dataclasses import dataclass

END, END_64, LOCATOR_64 = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07"
_FULL_32, _FULL_16 = 0xFFFFFFFF, 0xFFFF


@dataclass(frozen=True)
class Member:
    """A member's name, how it is kept (0: stored as it is) and where its header lies."""

    name: str
    method: int
    stored_size: int
    size: int
    header_at: int


def _at(source, start: int, size: int) -> bytes:
    source.seek(start)
    data = source.read(size)
    if len(data) < size:
        raise ValueError("the ZIP file ends too early")
    return data


def read_directory(source, length: int) -> list[Member]:
    """Members listed in the central directory of an open file of ``length`` bytes.

    Counts, sizes and places beyond the old limits are taken from the ZIP64 records.
    """
    tail_at = max(0, length - 22 - 65535)
    tail = _at(source, tail_at, length - tail_at)
    end = tail.rfind(END)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    locator_at = tail_at + end - 20
    if locator_at >= 0 and _FULL_16 == count or _FULL_32 in (size, start):
        locator = _at(source, locator_at, 20)
        if locator[:4] == LOCATOR_64:
            record = _at(source, struct.unpack_from("<Q", locator, 8)[0], 56)
            if record[:4] != END_64:
                raise ValueError("the ZIP64 end record is missing")
            count, size, start = struct.unpack_from("<QQQ", record, 32)
    directory = _at(source, start, size)
    members, at = [], 0
    for _ in range(count):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("the central directory is damaged")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        stored, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header_at, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                large = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full = next(large) if full == _FULL_32 else full
                stored = next(large) if stored == _FULL_32 else stored
                header_at = next(large) if header_at == _FULL_32 else header_at
            extra = extra[4 + n:]
        members.append(Member(name, method, stored, full, header_at))
        at += 46 + name_size + extra_size + comment_size
    return members


def content_start(source, member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if member.method:
        raise ValueError(f"{member.name} is compressed as a whole, so parts of it can't be read")
    header = _at(source, member.header_at, 30)
    if header[:4] != b"PK\x03\x04":
        raise ValueError(f"the header of {member.name} is damaged")
    return member.header_at + 30 + sum(struct.unpack_from("<HH", header, 26))
