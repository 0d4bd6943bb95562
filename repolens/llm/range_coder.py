"""Adaptive range coder for token ids, in blocks that stand alone.

A block's ids are cut into lanes that advance together, one id each per step, so
NumPy codes a whole step at once.  Three predictions are mixed for each id: the
id that last followed the two before it, the one that last followed the one
before it, and the frequencies so far.  How far the first two are trusted is
learned from how often they held in the same state.  Every block starts from an
empty model and carries a checksum, so it can be read without the others.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDRC"
HEADER = struct.Struct("<4sIIII")  # magic, ids, lanes, alphabet, checksum of the rest
LANES = 4096
PAIR_BITS = 18
TOTAL = 1 << 20  # sum of the frequencies of single ids
U = np.uint64
SETTLED, NARROW = U(1 << 48), U(1 << 32)


class Encoder:
    """Range coder of each lane: 64-bit low end and width, sent in 16-bit units, without carries."""

    def __init__(self, lanes: int, units: int):
        self.low, self.width = np.zeros(lanes, U), np.full(lanes, (1 << 64) - 1, U)
        self.out, self.used, self.every = np.zeros((lanes, units), "<u2"), np.zeros(lanes, np.int64), np.arange(lanes)

    def _shift(self, lanes: np.ndarray) -> None:
        self.out[lanes, self.used[lanes]] = self.low[lanes] >> U(48)
        self.used[lanes] += 1

    def narrow(self, at: np.ndarray | slice, start: np.ndarray, size: np.ndarray, total: np.ndarray | np.uint64) -> None:
        """Keep ``size`` of ``total`` parts from ``start`` on in the lanes ``at``; all are 64-bit and unsigned."""
        part = self.width[at] // total
        low, width = self.low[at] + start * part, part * size
        self.low[at], self.width[at] = low, width
        at = self.every[at]
        while len(at):
            settled = (low ^ (low + width)) < SETTLED
            moved = np.flatnonzero(settled | (width < NARROW))
            if not len(moved):
                return
            at, low, width, settled = at[moved], low[moved], width[moved], settled[moved]
            self._shift(at)
            low, width = low << U(16), np.where(settled, width, (~low + U(1)) & (NARROW - U(1))) << U(16)
            self.low[at], self.width[at] = low, width

    def finish(self) -> list[bytes]:
        for _ in range(4):
            self._shift(self.every)
            self.low <<= U(16)
        return [row[:n].tobytes() for row, n in zip(self.out, self.used)]


class Decoder(Encoder):
    """Follows the encoder's ranges and reads the next units where it would have written them."""

    def __init__(self, parts: list[bytes]):
        units = max(map(len, parts)) // 2
        super().__init__(len(parts), units + 1)
        for row, part in zip(self.out, parts):
            row[:len(part) // 2] = np.frombuffer(part, "<u2")
        self.code = np.zeros(len(parts), U)
        for _ in range(4):
            self._shift(self.every)

    def _shift(self, lanes: np.ndarray) -> None:
        unit = self.out[lanes, np.minimum(self.used[lanes], self.out.shape[1] - 1)]
        self.code[lanes] = (self.code[lanes] << U(16)) | unit.astype(U)
        self.used[lanes] += 1

    def target(self, at: np.ndarray | slice, total: np.ndarray | np.uint64) -> np.ndarray:
        return np.minimum((self.code[at] - self.low[at]) // (self.width[at] // total), total - U(1)).view(np.int64)


class Frequencies:
    """Shares of single ids, renewed from the ids so far at steps known to both sides."""

    def __init__(self, alphabet: int):
        self.counts = np.ones(alphabet, np.int64)
        self.renew()

    def renew(self) -> None:
        size = self.counts * (TOTAL - len(self.counts)) // self.counts.sum() + 1
        size[0] += TOTAL - size.sum()
        self.size, self.start = size.astype(U), (np.cumsum(size) - size).astype(U)
        self.owner = np.repeat(np.arange(len(size)), size)

    def learn(self, ids: np.ndarray) -> None:
        self.counts += 32 * np.bincount(ids.ravel(), minlength=len(self.counts))
        self.renew()


def _pass(steps: int, lanes: int, alphabet: int, coder: Encoder, known: np.ndarray | None) -> np.ndarray:
    """Code ``known`` (steps x lanes), or read it back when it is None, with one shared model."""
    ids = known if known is not None else np.zeros((steps, lanes), np.int64)
    single, every, whole = Frequencies(alphabet), slice(None), U(TOTAL)
    after_one, after_two = np.zeros(alphabet, np.int32), np.zeros(1 << PAIR_BITS, np.int32)
    trust_one, trust_two = np.zeros(alphabet, np.int8), np.zeros(1 << PAIR_BITS, np.int8)
    outcomes = np.ones((32, 3), np.int64)  # per state: second-order guess held, first-order guess held, neither
    last = before = np.zeros(lanes, np.int64)
    learned = 0
    for t in range(steps):
        if t - learned >= max(1, min(learned, 64)):
            single.learn(ids[learned:t])
            learned = t
        pair = (before * 0x9E3779B1 + last * 0x85EBCA6B >> 7) & ((1 << PAIR_BITS) - 1)
        two, one, sure_two, sure_one = after_two[pair], after_one[last], trust_two[pair], trust_one[last]
        state = (sure_two * 8 + sure_one * 2 + (two == one)).astype(np.int64)
        ends = np.cumsum(outcomes, 1)
        total = ends[:, 2].astype(U)[state]
        if known is not None:
            now = ids[t]
            held_two, held_one = now == two, now == one
            outcome = np.where(held_two, 0, 2 - held_one)
        else:
            value = coder.target(every, total)
            outcome = (value >= ends[:, 0][state]).astype(np.int64) + (value >= ends[:, 1][state])
        place = state * 3 + outcome
        coder.narrow(every, (ends - outcomes).ravel().astype(U)[place], outcomes.ravel().astype(U)[place], total)
        rare = np.flatnonzero(outcome == 2)
        if known is None:
            now = np.where(outcome == 0, two, one).astype(np.int64)
            now[rare] = single.owner[coder.target(rare, whole)]
            ids[t] = now
            held_two, held_one = now == two, now == one
        new = now[rare]
        coder.narrow(rare, single.start[new], single.size[new], whole)
        outcomes += 4 * np.bincount(place, minlength=96).reshape(32, 3)
        if outcomes.max() > 1 << 24:
            outcomes = outcomes // 2 + 1
        trust_two[pair] = np.minimum(sure_two + 1, 3) * held_two
        trust_one[last] = np.minimum(sure_one + 1, 3) * held_one
        after_two[pair], after_one[last] = now, now
        before, last = last, now
    return ids


def encode_block(ids: np.ndarray) -> bytes:
    """Header, length of each lane's code, and the codes."""
    ids = np.asarray(ids, np.int64)
    lanes = int(np.clip(len(ids) // 256, 1, LANES))
    steps = -(-len(ids) // lanes)
    alphabet = int(ids.max(initial=0)) + 1
    if alphabet > TOTAL // 2:
        raise ValueError(f"ids must be below {TOTAL // 2}")
    padded = np.zeros(steps * lanes, np.int64)
    padded[:len(ids)] = ids
    coder = Encoder(lanes, 4 * steps + 8)
    _pass(steps, lanes, alphabet, coder, np.ascontiguousarray(padded.reshape(lanes, steps).T))
    parts = coder.finish()
    body = np.array([len(p) for p in parts], "<u4").tobytes() + b"".join(parts)
    return HEADER.pack(MAGIC, len(ids), lanes, alphabet, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    magic, n, lanes, alphabet, checksum = HEADER.unpack_from(block)
    body = block[HEADER.size:]
    if magic != MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("damaged block of token ids")
    ends = np.cumsum(np.frombuffer(body, "<u4", lanes)) + 4 * lanes
    parts = [body[a:b] for a, b in zip([4 * lanes, *ends[:-1].tolist()], ends.tolist())]
    return _pass(-(-n // lanes), lanes, alphabet, Decoder(parts), None).T.ravel()[:n]
