"""Counting quotient filters: sorted fingerprints with their counts, packed.

All fingerprints of a filter share their top ``common`` bits.  Of the other bits, the
first ones are the quotient and the rest the remainder.  The quotient is not stored
with each fingerprint: one bit a quotient says whether it occurs, and one bit a
fingerprint says whether it is the last of its quotient.  Nothing is lost by packing,
so filters of any sizes can be merged in the order of their fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def low_bits(values: np.ndarray, bits: int) -> np.ndarray:
    return values & np.uint64((1 << bits) - 1)


def pack(prints: np.ndarray, counts: np.ndarray, common: int) -> bytes:
    """A filter of distinct ascending 64-bit fingerprints, at least one, with their counts."""
    quotient_bits = min(len(prints).bit_length(), 32)
    rest = 64 - common - quotient_bits
    quotients = (low_bits(prints, 64 - common) >> np.uint64(rest)).astype(np.int64)
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotients] = True
    last = np.append(quotients[1:] != quotients[:-1], True)
    remainders = low_bits(prints, rest).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-rest // 8)]
    sizes = np.array([len(prints), quotient_bits], "<i8")
    parts = [sizes, np.packbits(occupied), np.packbits(last), remainders, counts.astype("<i8")]
    return b"".join(part.tobytes() for part in parts)


def unpack(packed: bytes, top: int, common: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and counts of a filter whose fingerprints start with the bits of ``top``."""
    size, quotient_bits = (int(n) for n in np.frombuffer(packed, "<i8", 2))
    rest = 64 - common - quotient_bits
    data, place = np.frombuffer(packed, np.uint8), 16

    def take(length: int) -> np.ndarray:
        nonlocal place
        place += length
        return data[place - length : place]

    occupied = np.flatnonzero(np.unpackbits(take(-(-(1 << quotient_bits) // 8)), count=1 << quotient_bits))
    last = np.unpackbits(take(-(-size // 8)), count=size)
    remainders = np.zeros((size, 8), np.uint8)
    width = -(-rest // 8)
    remainders[:, :width] = take(size * width).reshape(size, width)
    quotients = occupied[np.cumsum(last) - last].astype(np.uint64)
    high = np.uint64(top << (64 - common)) if common else np.uint64(0)
    prints = high | quotients << np.uint64(rest) | remainders.view("<u8").ravel()
    return prints, take(8 * size).view("<i8")


def merge(filters: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints of several unpacked filters, ascending, with their counts added up."""
    parts = list(filters)
    prints = np.concatenate([p for p, _ in parts])
    # A stable sort merges runs that are already in order.
    order = np.argsort(prints, kind="stable")
    prints = prints[order]
    firsts = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
    return prints[firsts], np.add.reduceat(np.concatenate([c for _, c in parts])[order], firsts)
