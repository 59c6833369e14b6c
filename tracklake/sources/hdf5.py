"""Reading the records of track files from their HDF5 bytes, without an HDF5 library.

Only what track files use is read: groups with symbol tables, and one-dimensional
datasets of plain numbers, fixed-length text or records of these, stored in chunks that
may be shuffled and deflated. Anything else raises ValueError.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

_SIGNATURE = b"\x89HDF\r\n\x1a\n"
_NOWHERE = (1 << 64) - 1  # the address of what is not stored
_SPACE, _TYPE, _LAYOUT, _FILTERS, _CONTINUED, _GROUP = 1, 3, 8, 11, 16, 17  # kinds of header messages
_DEFLATE, _SHUFFLE = 1, 2


class TrackFile:
    """The datasets of one file by path, as numpy arrays."""

    def __init__(self, content: bytes) -> None:
        self.data = content
        if content[:8] != _SIGNATURE:
            raise ValueError("not an HDF5 file")
        if len(content) < 96 or content[8] != 0 or content[13:15] != b"\x08\x08":
            raise ValueError("an HDF5 layout that track files do not use")
        if self._numbers(40, "Q")[0] != len(content):
            raise ValueError("the file is cut short")
        self.root = self._numbers(64, "Q")[0]

    def _numbers(self, at: int, layout: str) -> tuple[int, ...]:
        return struct.unpack_from("<" + layout, self.data, at)

    def _messages(self, header: int) -> dict[int, int]:
        """Where the content of each kind of message of an object stands."""
        version, _, _, _, size = self._numbers(header, "BBHII")
        if version != 1:
            raise ValueError("an object header that track files do not use")
        blocks, found = [(header + 16, size)], {}
        for at, size in blocks:  # a block may name further ones
            end = at + size
            while at + 8 <= end:
                kind, length = self._numbers(at, "HH")
                found[kind] = at + 8
                if kind == _CONTINUED:
                    blocks.append(self._numbers(at + 8, "QQ"))
                at += 8 + length
        return found

    def _leaves(self, node: int, key_size: int) -> list[tuple[int, int]]:
        """(key, child) addresses of the lowest entries of a B-tree."""
        if self.data[node : node + 4] != b"TREE":
            raise ValueError("a damaged index")
        level, entries = self._numbers(node + 5, "BH")
        keys = [node + 24 + n * (key_size + 8) for n in range(entries)]
        children = [(key, self._numbers(key + key_size, "Q")[0]) for key in keys]
        return [leaf for _, child in children for leaf in self._leaves(child, key_size)] if level else children

    def _text(self, at: int) -> str:
        return self.data[at : self.data.index(b"\0", at)].decode()

    def _members(self, header: int) -> dict[str, int]:
        """The headers of a group's members by name."""
        tree, heap = self._numbers(self._messages(header)[_GROUP], "QQ")
        names = self._numbers(heap + 24, "Q")[0]
        found = {}
        for _, node in self._leaves(tree, 8):
            for n in range(self._numbers(node + 6, "H")[0]):
                name, member = self._numbers(node + 8 + 40 * n, "QQ")
                found[self._text(names + name)] = member
        return found

    def _type(self, at: int) -> tuple[np.dtype, int]:
        """The numpy type that a datatype message describes, and where the message ends."""
        kind, bits, size = self.data[at] & 15, self._numbers(at + 1, "H")[0], self._numbers(at + 4, "I")[0]
        order = ">" if bits & 1 else "<"
        if kind == 0:
            return np.dtype(f"{order}{'i' if bits & 8 else 'u'}{size}"), at + 12
        if kind == 1:
            return np.dtype(f"{order}f{size}"), at + 20
        if kind == 3:
            return np.dtype(f"S{size}"), at + 8
        if kind != 6:
            raise ValueError(f"a datatype of class {kind}, which track files do not use")
        at += 8
        fields = []
        for _ in range(bits):
            name = self._text(at)
            at += len(name.encode()) // 8 * 8 + 8
            offset = self._numbers(at, "I")[0]
            own, at = self._type(at + 32)
            fields.append((name, own, offset))
        names, formats, offsets = zip(*fields, strict=True)
        return np.dtype({"names": names, "formats": formats, "offsets": offsets, "itemsize": size}), at

    def _read(self, header: int) -> np.ndarray:
        at = self._messages(header)
        rows = self._numbers(at[_SPACE] + 8, "Q")[0]
        dtype, _ = self._type(at[_TYPE])
        version, stored, dimensions, tree = self._numbers(at[_LAYOUT], "BBBQ")
        if (version, stored, dimensions) != (3, 2, 2):
            raise ValueError("a dataset that is not stored in chunks of one dimension")
        filters, place = [], at.get(_FILTERS, 0)
        for _ in range(self.data[place + 1] if place else 0):
            kind, name, _, values = self._numbers(place + 8, "HHHH")
            filters.append(kind)
            place += 8 + name + 4 * (values + values % 2)
        out = np.zeros(rows, dtype)
        for key, chunk in self._leaves(tree, 24) if tree != _NOWHERE else []:
            size, skipped, first = self._numbers(key, "IIQ")
            raw = self.data[chunk : chunk + size]
            for n, kind in reversed(list(enumerate(filters))):
                if skipped >> n & 1:
                    continue
                if kind == _DEFLATE:
                    raw = zlib.decompress(raw)
                elif kind == _SHUFFLE:
                    raw = np.frombuffer(raw, np.uint8).reshape(dtype.itemsize, -1).T.tobytes()
                else:
                    raise ValueError(f"a chunk packed by filter {kind}, which track files do not use")
            part = np.frombuffer(raw, dtype)[: rows - first]
            out[first : first + len(part)] = part
        return out

    def dataset(self, path: str) -> np.ndarray | None:
        """The dataset at a path like ``/metadata/songs``; None if there is none."""
        at = self.root
        for name in path.strip("/").split("/"):
            at = self._members(at).get(name)
            if at is None:
                return None
        return self._read(at)


def decode_track(content: bytes) -> dict:
    """The record datasets and rhythm series of a track file; None for those that it lacks.

    A file without metadata, or whose bytes are damaged, raises ValueError. Text keeps its
    bytes but for the NULs that end it.
    """
    try:
        file = TrackFile(content)
        found = {}
        for name in ("metadata", "analysis", "musicbrainz"):
            rows = file.dataset(f"/{name}/songs")
            found[name] = None if rows is None else [dict(zip(rows.dtype.names, row, strict=True)) for row in rows.tolist()]
        for name in ("bars_start", "beats_start", "tatums_start"):
            series = file.dataset(f"/analysis/{name}")
            found[name] = None if series is None else series.tolist()
    except (struct.error, zlib.error, IndexError, KeyError, TypeError, RecursionError) as error:
        raise ValueError(f"a damaged file: {error}") from error
    if found["metadata"] is None:
        raise ValueError("no /metadata/songs")
    return found
