"""An adaptive range coder for token ids that works on many blocks at once.

Ids are cut into blocks of 4,096. Every block starts from scratch, so blocks can be decoded
alone and all blocks of a chunk can take each step together as one vector operation.

Three predictions are mixed for each id: the id that followed the last two ids (order 2), the
id that followed the last one (order 1), and the frequencies of all ids in the chunk (order
0). How much each counts is learnt for every combination of how reliable the first two have
been. The coder first encodes which prediction was right and, if it was order 0, the id.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 4096
# Blocks coded together; a chunk has at most BLOCK * LANES ids.
LANES = 1024
_SLOTS = 1024
_CLASS_BITS, _ID_BITS = 16, 20
_ID, _SURE = (1 << 20) - 1, 20
U = np.uint64


class _Model:
    """Predictions for the next id of every block; coder and decoder update it alike."""

    def __init__(self, lanes: int):
        self.row = np.arange(lanes) * _SLOTS
        self.first = np.zeros(lanes * _SLOTS, np.int32)
        self.second = np.zeros(lanes * _SLOTS, np.int32)
        self.right = np.full((2, lanes * 16), 1 << 14, np.int32)
        self.lane16 = np.arange(lanes) * 16
        self.last = np.zeros(lanes, np.int32)
        self.before = np.zeros(lanes, np.int32)

    def predict(self, n: int) -> None:
        """Predicted ids ``a`` (order 2) and ``b`` (order 1) and the share of each."""
        last = self.last[:n]
        self.at1 = self.row[:n] + (last * 40503 >> 4 & _SLOTS - 1)
        self.at2 = self.row[:n] + ((last * 40503 ^ self.before[:n] * 30011) >> 5 & _SLOTS - 1)
        self.slot1, self.slot2 = self.first[self.at1], self.second[self.at2]
        self.a, self.b = self.slot2 & _ID, self.slot1 & _ID
        self.context = self.lane16[:n] + (self.slot2 >> _SURE) * 4 + (self.slot1 >> _SURE)
        self.pa, self.pb = self.right[0][self.context], self.right[1][self.context]
        self.fa = self.pa + 16
        self.fb = ((65536 - self.fa) * (self.pb >> 2) >> 14) + 16

    def update(self, n: int, ids: np.ndarray) -> None:
        hit2, hit1 = ids == self.a, ids == self.b
        self.right[0][self.context] = self.pa + (((hit2 * 65000) - self.pa) >> 5)
        self.right[1][self.context] = np.where(hit2, self.pb, self.pb + (((hit1 * 65000) - self.pb) >> 5))
        for table, at, slot, hit in ((self.first, self.at1, self.slot1, hit1), (self.second, self.at2, self.slot2, hit2)):
            sure = slot >> _SURE
            kept = slot + (np.where(hit, sure < 3, -1) << _SURE)
            table[at] = np.where(hit | (sure > 1), kept, ids | 1 << _SURE)
        self.before[:n] = self.last[:n]
        self.last[:n] = ids


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their shares of 2^20, none of them zero."""
    symbols, counts = np.unique(ids, return_counts=True)
    room = (1 << _ID_BITS) - len(symbols)
    share = 1 + counts * room // counts.sum()
    share[np.argmax(share)] += (1 << _ID_BITS) - share.sum()
    return symbols, share


def encode_chunk(ids: np.ndarray) -> bytes:
    """Encode up to ``BLOCK * LANES`` ids below 2^20."""
    ids = np.ascontiguousarray(ids, np.int32)
    lanes = -(-len(ids) // BLOCK)
    grid = np.zeros(lanes * BLOCK, np.int32)
    grid[:len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, BLOCK).T)
    symbols, share = _frequencies(ids)
    rank = np.zeros(int(symbols[-1]) + 1, np.int32)
    rank[symbols] = np.arange(len(symbols))
    start = (np.cumsum(share) - share).astype(U)
    share64 = share.astype(U)

    low, span = np.zeros(lanes, U), np.full(lanes, 1 << 48, U)
    digits = np.zeros((lanes, 2 * BLOCK + 4), np.uint32)
    size = np.zeros(lanes, np.int64)

    def code(at, start: np.ndarray, share: np.ndarray, bits: int) -> None:
        unit = span[at] >> U(bits)
        lo, sp = low[at] + start * unit, share * unit
        short = np.flatnonzero(sp <= U(1 << 32))
        if len(short):
            lane = every[at][short]
            digits[lane, size[lane]] = lo[short] >> U(32)
            size[lane] += 1
            lo[short] = (lo[short] & U(0xFFFFFFFF)) << U(16)
            sp[short] <<= U(16)
        low[at], span[at] = lo, sp

    model, every = _Model(lanes), np.arange(lanes)
    short_lane = len(ids) - (lanes - 1) * BLOCK
    for t in range(BLOCK if lanes > 1 else len(ids)):
        n = lanes if t < short_lane else lanes - 1
        now = grid[t, :n]
        model.predict(n)
        hit2 = now == model.a
        hit1 = (now == model.b) & ~hit2
        both = model.fa + model.fb
        code(slice(n), np.where(hit2, 0, np.where(hit1, model.fa, both)).astype(U),
             np.where(hit2, model.fa, np.where(hit1, model.fb, 65536 - both)).astype(U), _CLASS_BITS)
        other = np.flatnonzero(~(hit2 | hit1))
        if len(other):
            r = rank[now[other]]
            code(other, start[r], share64[r], _ID_BITS)
        model.update(n, now)
    for shift in (32, 16, 0):
        digits[every, size] = low >> U(shift) if shift == 32 else low >> U(shift) & U(0xFFFF)
        size += 1
    for i in range(digits.shape[1] - 1, 0, -1):  # carry digits over 2^16 to the one before
        digits[:, i - 1] += digits[:, i] >> 16
    digits &= 0xFFFF

    table = zlib.compress(np.diff(symbols, prepend=0).astype("<u4").tobytes() + share.astype("<u4").tobytes(), 1)
    sums = [zlib.crc32(ids[i * BLOCK:(i + 1) * BLOCK].astype("<u4").tobytes()) for i in range(lanes)]
    body = b"".join(digits[i, :size[i]].astype("<u2").tobytes() for i in range(lanes))
    head = struct.pack("<4I", len(ids), len(symbols), len(table), zlib.crc32(table))
    return head + table + size.astype("<u4").tobytes() + np.array(sums, "<u4").tobytes() + body


def decode_chunk(data: bytes) -> np.ndarray:
    """Ids of a chunk; raises ValueError if the table or a block is damaged."""
    count, kinds, table_size, table_sum = struct.unpack_from("<4I", data)
    at = 16 + table_size
    if zlib.crc32(data[16:at]) != table_sum:
        raise ValueError("the frequency table is damaged")
    table = np.frombuffer(zlib.decompress(data[16:at]), "<u4").astype(np.int64)
    symbols, share = np.cumsum(table[:kinds]).astype(np.int32), table[kinds:]
    start = (np.cumsum(share) - share).astype(U)
    share64 = share.astype(U)
    find = np.repeat(np.arange(kinds, dtype=np.int32), share)
    lanes = -(-count // BLOCK)
    size = np.frombuffer(data, "<u4", lanes, at).astype(np.int64)
    sums = np.frombuffer(data, "<u4", lanes, at + 4 * lanes)
    digits = np.concatenate([np.frombuffer(data, "<u2", offset=at + 8 * lanes), np.zeros(4, "<u2")]).astype(U)
    read = np.cumsum(size) - size
    value = (digits[read] << U(32)) + (digits[read + 1] << U(16)) + digits[read + 2]
    read += 3
    span = np.full(lanes, 1 << 48, U)

    def settle(at, unit: np.ndarray, start: np.ndarray, share: np.ndarray) -> None:
        v, sp = value[at] - start * unit, share * unit
        short = np.flatnonzero(sp <= U(1 << 32))
        if len(short):
            lane = every[at][short]
            v[short] = (v[short] << U(16)) | digits[np.minimum(read[lane], len(digits) - 1)]
            read[lane] += 1
            sp[short] <<= U(16)
        value[at], span[at] = v, sp

    grid = np.zeros((BLOCK, lanes), np.int32)
    model, every = _Model(lanes), np.arange(lanes)
    short_lane = count - (lanes - 1) * BLOCK
    for t in range(BLOCK if lanes > 1 else count):
        n = lanes if t < short_lane else lanes - 1
        model.predict(n)
        unit = span[:n] >> U(_CLASS_BITS)
        point = np.minimum(value[:n] // unit, U(65535)).astype(np.int32)
        both = model.fa + model.fb
        hit2 = point < model.fa
        hit1 = (point < both) & ~hit2
        settle(slice(n), unit, np.where(hit2, 0, np.where(hit1, model.fa, both)).astype(U),
               np.where(hit2, model.fa, np.where(hit1, model.fb, 65536 - both)).astype(U))
        now = np.where(hit2, model.a, model.b)
        other = np.flatnonzero(~(hit2 | hit1))
        if len(other):
            unit = span[other] >> U(_ID_BITS)
            r = find[np.minimum(value[other] // unit, U(len(find) - 1)).astype(np.int64)]
            settle(other, unit, start[r], share64[r])
            now[other] = symbols[r]
        grid[t, :n] = now
        model.update(n, now)
    ids = np.ascontiguousarray(grid.T).reshape(-1)[:count]
    for i in range(lanes):
        if zlib.crc32(ids[i * BLOCK:(i + 1) * BLOCK].astype("<u4").tobytes()) != sums[i]:
            raise ValueError(f"block {i} is damaged")
    return ids
