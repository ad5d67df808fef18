"""Context-mixing range coder for self-contained blocks of token ids.

The next token's probability is a weighted sum of three predictions: token frequency (order 0), the
usual successor of the previous token (order 1), and the usual successor of the previous two tokens
(order 2). Predictions and weights are reset for each block and adapt during coding, so no model is
stored and each block can be decoded independently.

Each block is split into lanes of consecutive tokens. The lanes share one model and advance in
lockstep, one token per step, so each step takes only a few vectorised operations. Integer
arithmetic keeps decoding deterministic across platforms.

Binary layout (little-endian): the header, 8 bytes of coder state per lane, 4-byte words in decoder
read order, and a CRC-32 of all preceding bytes.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TOK1"
LANE_LENGTH = 512
MAX_VOCABULARY = 2**19

# Magic bytes, vocabulary size, token count, and CRC-32 of the token ids as uint32 values.
_HEADER = struct.Struct("<4sIQI")
_CHECKSUM = struct.Struct("<I")
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 10
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_PAIR_SLOTS = 2**18
_PAIR_HASH = 40_503
_STATES = 32
_WORD = 2**32


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _ContextMixingModel:
    """Adaptive context-mixing model that predicts the next token in each lane.

    Each order-1 or order-2 entry stores a predicted id, with a confidence counter in its two low
    bits. Hits increment the counter and misses decrement it; a miss at zero confidence replaces the
    prediction. Mixing weights are each order's share of hits so far in the same state, defined by
    both confidence counters and whether the predictions agree.
    """

    def __init__(self, vocabulary: int, lanes: int):
        self._vocabulary = vocabulary
        self._counts = np.zeros(vocabulary, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._entries = np.zeros(vocabulary + _PAIR_SLOTS, np.int32)
        self._slots = np.zeros((2, lanes), np.intp)
        self._slots[1] = vocabulary
        self._outcomes = np.tile(np.array([[4], [1], [1]]), _STATES)
        self._steps = 0
        self._scale_counts()
        self._predict()

    def _scale_counts(self) -> None:
        smoothed_counts = self._counts * 16 + 1
        remaining_mass = 2**_FREQUENCY_BITS - self._vocabulary
        self._sizes = (
            1 + smoothed_counts * remaining_mass // smoothed_counts.sum()
        ).astype(np.int32)
        self._ends = self._sizes.cumsum(dtype=np.int32)
        self._owners = None

    def _predict(self) -> None:
        self._current = self._entries.take(self._slots)
        self._guesses = predictions = self._current >> 2
        self._trust = confidence = self._current & 3
        self._state = (
            confidence[0] * 8 + confidence[1] * 2 + (predictions[0] == predictions[1])
        ).astype(np.intp)
        weights = self._outcomes * (2**_WEIGHT_BITS - 1) // self._outcomes.sum(axis=0)
        weights[0] = 2**_WEIGHT_BITS - weights[1] - weights[2]
        weights[1:] <<= _FREQUENCY_BITS
        lane_weights = weights.astype(np.int32).take(self._state, axis=1)
        self._base_weight, self._guess_weights = lane_weights[0], lane_weights[1:]

    def intervals(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each lane's token interval within `[0, 2**_TOTAL_BITS)`."""
        ids_int32 = ids.astype(np.int32)
        sizes = self._sizes.take(ids)
        lower_mass = self._guess_weights * (self._guesses < ids_int32)
        match_mass = self._guess_weights * (self._guesses == ids_int32)
        starts = (
            self._base_weight * (self._ends.take(ids) - sizes)
            + lower_mass[0]
            + lower_mass[1]
        )
        sizes = self._base_weight * sizes + match_mass[0] + match_mass[1]
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def ids_at(self, cdf_values: np.ndarray) -> np.ndarray:
        """Return the token id whose interval contains each lane's cumulative frequency value."""
        if self._owners is None:
            ids = np.arange(
                self._vocabulary, dtype=np.min_scalar_type(self._vocabulary)
            )
            self._owners = np.repeat(ids, self._sizes)
        # Each prediction's mass follows its order-0 interval. Subtract both before the lookup.
        predictions = self._guesses
        weights = self._guess_weights
        starts = self._base_weight * self._ends.take(predictions)
        starts[0] += weights[1] * (predictions[1] < predictions[0])
        starts[1] += weights[0] * (predictions[0] <= predictions[1])
        context_mass = np.minimum(np.maximum(cdf_values + 1 - starts, 0), weights)
        order0_values = (
            (cdf_values - context_mass[0] - context_mass[1]) / self._base_weight
        ).astype(np.intp)
        return self._owners.take(order0_values).astype(np.intp)

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with each lane's observed token and predict the next one."""
        ids_int32 = ids.astype(np.int32)
        hits = self._guesses == ids_int32
        matched_orders = np.maximum(hits[0].view(np.uint8), hits[1].view(np.uint8) * 2)
        outcome_counts = np.bincount(
            self._state + matched_orders * _STATES, minlength=3 * _STATES
        )
        self._outcomes += outcome_counts.reshape(3, _STATES)

        confidence_delta = (hits & (self._trust < 3)).view(np.int8) - (~hits).view(
            np.int8
        )
        entries = self._current + confidence_delta
        entries += (~hits & (self._trust == 0)) * (ids_int32 * 4 - entries)
        self._entries.put(self._slots, entries)
        pair_hashes = (self._slots[0] * _PAIR_HASH + ids) & (_PAIR_SLOTS - 1)
        self._slots[0], self._slots[1] = ids, self._vocabulary + pair_hashes

        self._steps += 1
        self._uncounted.append(ids)
        if self._steps.bit_count() == 1:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=self._vocabulary
            )
            self._uncounted.clear()
            self._scale_counts()
        self._predict()


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Compress token ids in `[0, vocabulary)` into a block. The input may be empty."""
    if not 0 < vocabulary <= MAX_VOCABULARY:
        raise ValueError(f"A vocabulary has from 1 to {MAX_VOCABULARY} ids")
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary:
        raise ValueError(f"An id lies outside the vocabulary of {vocabulary}")
    lanes, steps = _lane_shape(len(ids))
    token_matrix = np.pad(ids, (0, lanes * steps - len(ids))).reshape(lanes, steps)
    model = _ContextMixingModel(vocabulary, lanes)
    low = np.zeros(lanes, np.uint64)
    carry = np.zeros(lanes, bool)
    range_width = np.full(lanes, 2**64 - 1, np.uint64)
    emitted = []
    for step_ids in np.ascontiguousarray(token_matrix.T):
        step_ids = step_ids.astype(np.intp)
        starts, sizes = model.intervals(step_ids)
        scale = range_width >> _TOTAL_BITS
        increment = scale * starts
        low += increment
        carry |= low < increment
        range_width = scale * sizes
        renorm_lanes = np.flatnonzero(range_width < _WORD)
        renorm_low = low.take(renorm_lanes)
        emitted.append((renorm_lanes, renorm_low >> 32, carry.take(renorm_lanes)))
        low[renorm_lanes], carry[renorm_lanes] = renorm_low << 32, False
        range_width[renorm_lanes] <<= 32
        model.learn(step_ids)

    # Iterate in reverse to propagate carries and arrange the words in decoder read order.
    words = []
    for renorm_lanes, high_words, overflowed in reversed(emitted):
        window = low.take(renorm_lanes)
        high_words += carry.take(renorm_lanes)
        words.append(window.astype("<u4"))
        low[renorm_lanes] = (high_words << 32) | (window >> 32)
        carry[renorm_lanes] = overflowed | (high_words >= _WORD)
    header = _HEADER.pack(MAGIC, vocabulary, len(ids), zlib.crc32(ids.astype("<u4")))
    body = b"".join([header, low.astype("<u8"), *reversed(words)])
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block to little-endian uint32 ids, raising `CorruptBlockError` if it is corrupt."""
    body = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if not body.startswith(MAGIC) or checksum != _CHECKSUM.pack(zlib.crc32(body)):
        raise CorruptBlockError("The bytes of a block do not match their checksum")
    _, vocabulary, num_tokens, ids_checksum = _HEADER.unpack_from(body)
    lanes, steps = _lane_shape(num_tokens)
    code = np.frombuffer(body, "<u8", lanes, _HEADER.size).astype(np.uint64)
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + code.nbytes)
    model = _ContextMixingModel(vocabulary, lanes)
    range_width = np.full(lanes, 2**64 - 1, np.uint64)
    token_matrix = np.empty((steps, lanes), "<u4")
    for row in token_matrix:
        scale = range_width >> _TOTAL_BITS
        row[:] = step_ids = model.ids_at((code // scale).astype(np.int32))
        starts, sizes = model.intervals(step_ids)
        code -= scale * starts
        range_width = scale * sizes
        renorm_lanes = np.flatnonzero(range_width < _WORD)
        code[renorm_lanes] = (code.take(renorm_lanes) << 32) | words[
            : len(renorm_lanes)
        ]
        range_width[renorm_lanes] <<= 32
        words = words[len(renorm_lanes) :]
        model.learn(step_ids)
    ids = token_matrix.T.ravel()[:num_tokens]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError(
            "The decoded ids of a block do not match their checksum"
        )
    return ids


def _lane_shape(num_tokens: int) -> tuple[int, int]:
    lanes = max(1, -(-num_tokens // LANE_LENGTH))
    return lanes, -(-num_tokens // lanes)
