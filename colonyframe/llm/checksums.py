"""CRC-32 of any stretch of a byte array, from running checksums at its two ends.

Without its start value and final inversion, a CRC is linear over GF(2): the state after the stretch ``a..b`` is
the state at ``b`` with the state at ``a`` cancelled out, once the latter has moved over ``b - a`` zero bytes.
Moving over 2**j zero bytes is a fixed linear map of 32 bits, so any distance takes a few table lookups.
"""

from __future__ import annotations

import numpy as np

#: CRC-32 as zlib, gzip and Parquet have it, lowest bit first.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL = np.uint32(0xFFFFFFFF)
#: Bytes that one lane of the running checksum goes through.
_LANE = 512


def _byte_steps() -> np.ndarray:
    state = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        state = np.where(state & 1, (state >> 1) ^ _POLYNOMIAL, state >> 1)
    return state


_STEP = _byte_steps()


def _apply(tables: np.ndarray, state: np.ndarray) -> np.ndarray:
    """A linear map given as one table for each byte of the state."""
    return (tables[0][state & 255] ^ tables[1][(state >> 8) & 255]
            ^ tables[2][(state >> 16) & 255] ^ tables[3][state >> 24])


def _zero_moves() -> list[np.ndarray]:
    """Maps for moving over 1, 2, 4, ... zero bytes, up to 2**40."""
    state = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * 8)[:, None]
    moves = [_STEP[state & 255] ^ (state >> 8)]
    for _ in range(40):
        moves.append(_apply(moves[-1], moves[-1]))
    return moves


_MOVES = _zero_moves()


def _moved(state: np.ndarray, distance: np.ndarray) -> np.ndarray:
    state = state.copy()
    for j in range(int(distance.max(initial=0)).bit_length()):
        some = np.flatnonzero((distance >> j) & 1)
        state[some] = _apply(_MOVES[j], state[some])
    return state


def running(data: np.ndarray) -> np.ndarray:
    """The linear state before every byte of ``data`` (``uint8``) and after the last.

    Lanes of equal length advance side by side: once to find what each adds, and again from their true start.
    """
    lanes = len(data) // _LANE + 1
    padded = np.zeros(lanes * _LANE, np.uint8)
    padded[:len(data)] = data
    columns = np.ascontiguousarray(padded.reshape(lanes, _LANE).T)
    state = np.zeros(lanes, np.uint32)
    for column in columns:
        state = _STEP[(state & 255) ^ column] ^ (state >> 8)
    before = np.concatenate([np.zeros(1, np.uint32), state[:-1]])
    reach = 1
    while reach < lanes:  # each start takes in twice as many lanes before it every time
        over = _MOVES[(_LANE * reach).bit_length() - 1]
        before[reach:] ^= _apply(over, before[:-reach])
        reach *= 2
    states = np.empty((_LANE, lanes), np.uint32)
    for i, column in enumerate(columns):
        states[i] = before
        before = _STEP[(before & 255) ^ column] ^ (before >> 8)
    return np.ascontiguousarray(states.T).ravel()[:len(data) + 1]


def crc32(states: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of the bytes from each ``start`` up to each ``end``, given the ``running`` states."""
    return ~(states[end] ^ _moved(states[start] ^ _ALL, end - start))
