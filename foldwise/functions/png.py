"""A small PNG reader for per-image work inside Spark tasks.

Reads PNG of every colour type at bit depths 8 and 16 (palette and grey also
at 1, 2 and 4 bits), interlaced or not, checking chunk CRCs, the end chunk and
the complete image data stream. Returns RGB bytes; grey is repeated in all
three channels and alpha is dropped without blending.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Samples per pixel of each PNG colour type: grey, RGB, palette, grey+alpha, RGBA.
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# First column and row, and steps, of the seven passes of an interlaced image.
PASSES = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


def _paeth(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    p = a + b - c
    pa, pb, pc = np.abs(p - a), np.abs(p - b), np.abs(p - c)
    return np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c))


def _by_row(kinds: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Undo filters that look left or up only, a row at a time."""
    out = np.zeros_like(lines)
    above = np.zeros_like(lines[0])
    for y, kind in enumerate(kinds.tolist()):
        line = lines[y]
        above = out[y] = (line, np.cumsum(line, axis=0), line + above)[kind] & 255
    return out


def _by_diagonal(kinds: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Undo any filters, a diagonal at a time: its pixels don't depend on each other.

    Slot y of diagonal d holds pixel d - y of row y. Slots left of the image
    come out as zero, as the filters want them.
    """
    h, w, bpp = lines.shape
    y, x = np.indices((h, w))
    raw = np.zeros((w + h - 1, h, bpp), np.int32)
    raw[x + y, y] = lines
    out = np.zeros((w + h + 1, h + 1, bpp), np.int32)
    kind = kinds.astype(np.int64)[:, None]
    for d in range(w + h - 1):
        left, up, corner = out[d + 1, 1:], out[d + 1, :-1], out[d, :-1]
        guess = np.choose(kind, (0, left, up, left + up >> 1, _paeth(left, up, corner)))
        out[d + 2, 1:] = raw[d] + guess & 255
    return out[x + y + 2, y + 1]


def _unfilter(rows: np.ndarray, bpp: int) -> np.ndarray:
    """Undo the per-scanline filters (rows: h x (1 + stride) bytes)."""
    kinds = rows[:, 0]
    if kinds.max() > 4:
        raise ValueError("bad filter")
    lines = rows[:, 1:].reshape(len(rows), -1, bpp).astype(np.int32)
    return (_by_row if kinds.max() < 3 else _by_diagonal)(kinds, lines).reshape(len(rows), -1)


def _samples(data: np.ndarray, height: int, width: int, samples: int, depth: int) -> np.ndarray:
    """Values (height x width x samples) of scanlines; 16-bit ones keep their upper byte."""
    flat = _unfilter(data.reshape(height, -1), max(1, samples * depth // 8))
    if depth == 16:
        return flat.reshape(height, width, samples, 2)[..., 0]
    if depth == 8:
        return flat.reshape(height, width, samples)
    bits = np.unpackbits(flat.astype(np.uint8), axis=1)[:, :width * depth]
    weights = 1 << np.arange(depth - 1, -1, -1)
    return (bits.reshape(height, width, depth) * weights).sum(axis=2)[:, :, None]


def read_png(data: bytes | None) -> tuple[int, int, int, np.ndarray] | None:
    """(height, width, source channels, RGB uint8 array h x w x 3), or None
    when the bytes are not a complete, supported PNG image."""
    if data is None or len(data) < 8 or bytes(data[:8]) != SIGNATURE:
        return None
    data = bytes(data)
    pos, ihdr, palette, idat, ended = 8, None, None, [], False
    while pos + 12 <= len(data):
        length = int.from_bytes(data[pos:pos + 4], "big")
        kind = data[pos + 4:pos + 8]
        end = pos + 12 + length
        if end > len(data):
            return None
        body = data[pos + 8:pos + 8 + length]
        if zlib.crc32(kind + body) & 0xFFFFFFFF != int.from_bytes(data[end - 4:end], "big"):
            return None
        pos = end
        if kind == b"IHDR":
            ihdr = body
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
    if not ended or ihdr is None or len(ihdr) != 13 or not idat:
        return None
    width, height, depth, ctype, _, _, interlace = struct.unpack(">IIBBBBB", ihdr)
    if ctype not in CHANNELS or interlace > 1 or width == 0 or height == 0:
        return None
    if depth not in (1, 2, 4, 8, 16) or (depth < 8 and ctype not in (0, 3)) or (depth == 16 and ctype == 3):
        return None
    if ctype == 3 and palette is None:
        return None
    inflater = zlib.decompressobj()
    try:
        raw = np.frombuffer(inflater.decompress(b"".join(idat)), np.uint8)
    except zlib.error:
        return None
    samples = CHANNELS[ctype]
    parts, total = [], 0  # (column, row, steps, height, width, bytes) of each pass with pixels
    for x, y, dx, dy in PASSES if interlace else ((0, 0, 1, 1),):
        h, w = -(-(height - y) // dy), -(-(width - x) // dx)
        if h > 0 and w > 0:
            size = h * (1 + (w * samples * depth + 7) // 8)
            parts.append((x, y, dx, dy, h, w, size))
            total += size
    if not inflater.eof or len(raw) != total:
        return None
    values, at = np.zeros((height, width, samples), np.int64), 0
    for x, y, dx, dy, h, w, size in parts:
        try:
            values[y::dy, x::dx] = _samples(raw[at:at + size], h, w, samples, depth)
        except ValueError:
            return None
        at += size
    if ctype == 3:
        if values.max() >= len(palette):
            return None
        rgb = palette[values[:, :, 0]]
    elif ctype in (0, 4):
        rgb = np.repeat(values[:, :, :1], 3, axis=2) * (255 // ((1 << min(depth, 8)) - 1))
    else:
        rgb = values[:, :, :3]
    return height, width, samples if ctype != 3 else 3, rgb.astype(np.uint8)
