"""An adaptive context-mixing range coder for one block of token ids.

An id's probability is a weighted sum of three predictions, all learned from the block so far:

* order 0: how often each id has occurred;
* order 1: the id that usually follows the previous id;
* order 2: the id that usually follows the previous two.

The weights are learned too, separately for each pair of order-1 and order-2 confidence levels. The
decoder applies the same updates as it decodes, so no model is stored and blocks are independent.

A block is split into lanes that share the model and advance in lockstep, vectorized with NumPy.
All arithmetic is on integers, so decoding is deterministic across platforms. The binary layout,
with little-endian numbers:

    "RMC1" | vocabulary size u32 | number of ids u32 | CRC-32 of the ids as u32
    | first 62 bits of every lane's code, u64 each | further code digits, u32 each
    | CRC-32 of all preceding bytes, u32
"""

import struct
from functools import cached_property
from zlib import crc32

import numpy as np

MAGIC = b"RMC1"
_HEADER = struct.Struct("<4sIII")
_TRAILER = struct.Struct("<I")

_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_PROBABILITY_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
MAX_VOCABULARY = 1 << (_FREQUENCY_BITS - 1)

_DIGIT_BITS = 32
_FULL_RANGE = 1 << 62
_SMALLEST_RANGE = _FULL_RANGE >> _DIGIT_BITS

_LANE_LENGTH = 512
_PAIR_SLOTS = 1 << 18
_PAIR_MULTIPLIER = 40503
_CONFIDENCE_BITS = 2
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_MIXER_CONTEXTS = 1 << (2 * _CONFIDENCE_BITS)
_STEPS_PER_REWEIGHTING = 8


class CorruptBlockError(ValueError):
    """Raised when stored blocks fail an integrity check."""


class _Frequencies:
    """The order-0 distribution, quantized to integer frequencies of at least 1 per id."""

    def __init__(self, counts: np.ndarray):
        total = 1 << _FREQUENCY_BITS
        widths = 1 + counts * (total - len(counts)) // counts.sum()
        widths[counts.argmax()] += total - widths.sum()
        self.widths = widths.astype(np.int32)
        self.starts = (np.cumsum(widths) - widths).astype(np.int32)

    @cached_property
    def id_at(self) -> np.ndarray:
        ids = np.arange(len(self.widths), dtype=np.min_scalar_type(len(self.widths)))
        return np.repeat(ids, self.widths)


class _ContextMixingModel:
    """The mixture distribution of each lane's next id. Two-row arrays hold orders 1 and 2."""

    def __init__(self, vocab_size: int, n_lanes: int):
        self._vocabulary = vocab_size
        self._step = 0
        self._uncounted: list[np.ndarray] = []
        self._counts = np.zeros(vocab_size, np.int64)
        self._order0 = _Frequencies(np.ones(vocab_size, np.int64))
        self._memory = np.zeros(vocab_size + _PAIR_SLOTS, np.int32)
        self._contexts = np.zeros((2, n_lanes), np.int64)
        self._credit = (
            np.repeat([[8], [1], [1]], _MIXER_CONTEXTS, axis=1) << _WEIGHT_BITS
        )
        self._reweigh()
        self._predict()

    def _predict(self) -> None:
        entries = self._memory.take(self._contexts)
        self._guesses, self._trust = (
            entries >> _CONFIDENCE_BITS,
            entries & _MAX_CONFIDENCE,
        )
        self._situation = (self._trust[0] << _CONFIDENCE_BITS | self._trust[1]).astype(
            np.int64
        )
        self._guess_mass = self._mass_by_situation.take(self._situation, axis=1)
        prediction_weight = (
            self._guess_mass[0] + self._guess_mass[1]
        ) >> _FREQUENCY_BITS
        self._order0_weight = (1 << _WEIGHT_BITS) - prediction_weight

    def ids_at(self, points: np.ndarray) -> np.ndarray:
        """Invert the CDF at `points`: subtract the predictions' mass, then look up in order 0."""
        mass = self._guess_mass
        prediction_starts = self._order0_weight * self._order0.starts.take(
            self._guesses
        )
        in_order = self._guesses[0] <= self._guesses[1]
        prediction_starts[0] += mass[1] * ~in_order
        prediction_starts[1] += mass[0] * in_order
        mass_below = np.minimum(
            np.maximum(points, prediction_starts) - prediction_starts, mass
        )
        order0_points = (points - mass_below[0] - mass_below[1]) // self._order0_weight
        return self._order0.id_at.take(order0_points).astype(np.int32)

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each id's interval, and update the model."""
        index = ids.astype(np.int64)
        is_hit = self._guesses == ids
        hit_mass = self._guess_mass * is_hit
        mass_below = self._guess_mass * (self._guesses < ids)
        start = (
            self._order0_weight * self._order0.starts.take(index)
            + mass_below[0]
            + mass_below[1]
        )
        order0_width = self._order0_weight * self._order0.widths.take(index)
        width = order0_width + hit_mass[0] + hit_mass[1]

        self._step += 1
        if self._step % _STEPS_PER_REWEIGHTING == 0:
            self._share_credit(np.vstack([order0_width, hit_mass]), width)
        self._count(ids)
        self._remember(ids, is_hit)
        pair_hash = (self._contexts[0] * _PAIR_MULTIPLIER + index) & (_PAIR_SLOTS - 1)
        self._contexts[0], self._contexts[1] = index, pair_hash + self._vocabulary
        self._predict()
        return start, width

    def _count(self, ids: np.ndarray) -> None:
        """Buffer the ids and rebuild the order-0 distribution each time the step count doubles."""
        self._uncounted.append(ids)
        if self._step.bit_count() == 1 and self._step < _LANE_LENGTH:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), minlength=self._vocabulary
            )
            self._uncounted = []
            self._order0 = _Frequencies(self._counts)

    def _remember(self, ids: np.ndarray, is_hit: np.ndarray) -> None:
        """Raise confidence on a hit, lower it on a miss; a miss at zero replaces the prediction."""
        confidence = self._trust + (is_hit & (self._trust < _MAX_CONFIDENCE)) - ~is_hit
        entries = (self._guesses << _CONFIDENCE_BITS) + confidence
        entries += (confidence < 0) * ((ids << _CONFIDENCE_BITS) - entries)
        self._memory.put(self._contexts, entries)

    def _share_credit(self, component_widths: np.ndarray, width: np.ndarray) -> None:
        """Update the mixture weights by online expectation-maximization."""
        self._credit -= self._credit >> 3
        responsibilities = (component_widths.astype(np.int64) << _WEIGHT_BITS) // width
        for totals, responsibility in zip(self._credit, responsibilities, strict=True):
            np.add.at(totals, self._situation, responsibility)
        self._reweigh()

    def _reweigh(self) -> None:
        weight_budget = (1 << _WEIGHT_BITS) - len(self._credit)
        weights = 1 + self._credit[1:] * weight_budget // self._credit.sum(axis=0)
        self._mass_by_situation = (weights << _FREQUENCY_BITS).astype(np.int32)


def _lanes_and_steps(n_tokens: int) -> tuple[int, int]:
    n_lanes = max(1, -(-n_tokens // _LANE_LENGTH))
    return n_lanes, -(-n_tokens // n_lanes)


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress token ids in `[0, vocab_size)` into an independently decodable block."""
    if not 0 < vocab_size <= MAX_VOCABULARY:
        raise ValueError(
            f"A vocabulary has 1 to {MAX_VOCABULARY} ids, not {vocab_size}."
        )
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocab_size:
        raise ValueError(f"Ids must lie between 0 and {vocab_size - 1}.")
    n_lanes, n_steps = _lanes_and_steps(len(ids))
    padded = np.zeros(n_lanes * n_steps, "<i4")
    padded[: len(ids)] = ids

    model = _ContextMixingModel(vocab_size, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    range_size = np.full(n_lanes, _FULL_RANGE)
    shifts = []
    for next_ids in np.ascontiguousarray(padded.reshape(n_lanes, n_steps).T):
        scale = range_size >> _PROBABILITY_BITS
        start, width = model.advance(next_ids)
        low += scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < _SMALLEST_RANGE)
        shifts.append((renorm_lanes, low[renorm_lanes]))
        low[renorm_lanes] = 0
        range_size[renorm_lanes] <<= _DIGIT_BITS

    # A lane's code is the sum of its shifted lower bounds. Add in reverse to propagate carries.
    digits = []
    for renorm_lanes, previous_low in reversed(shifts):
        current_low = low[renorm_lanes]
        digits.append(current_low.astype("<u4"))
        low[renorm_lanes] = previous_low + (current_low >> _DIGIT_BITS)
    header = _HEADER.pack(MAGIC, vocab_size, len(ids), crc32(padded[: len(ids)]))
    body = b"".join([header, low.astype("<u8"), *reversed(digits)])
    return body + _TRAILER.pack(crc32(body))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into its token ids, as little-endian unsigned 32-bit integers."""
    body = block[: -_TRAILER.size]
    trailer = block[-_TRAILER.size :]
    if len(body) < _HEADER.size or trailer != _TRAILER.pack(crc32(body)):
        raise CorruptBlockError("The block's bytes do not match their checksum.")
    magic, vocab_size, n_tokens, checksum = _HEADER.unpack_from(body)
    if magic != MAGIC:
        raise CorruptBlockError(f"Unknown block format {magic!r}.")
    n_lanes, n_steps = _lanes_and_steps(n_tokens)
    code = np.frombuffer(body, "<u8", n_lanes, _HEADER.size).astype(np.int64)
    digits = np.frombuffer(body, "<u4", offset=_HEADER.size + code.nbytes)

    model = _ContextMixingModel(vocab_size, n_lanes)
    range_size = np.full(n_lanes, _FULL_RANGE)
    decoded = np.empty((n_steps, n_lanes), "<i4")
    for next_ids in decoded:
        scale = range_size >> _PROBABILITY_BITS
        next_ids[:] = model.ids_at((code // scale).astype(np.int32))
        start, width = model.advance(next_ids)
        code -= scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < _SMALLEST_RANGE)
        code[renorm_lanes] = (
            code[renorm_lanes] << _DIGIT_BITS | digits[: len(renorm_lanes)]
        )
        range_size[renorm_lanes] <<= _DIGIT_BITS
        digits = digits[len(renorm_lanes) :]

    ids = decoded.T.ravel()[:n_tokens].view("<u4")
    if crc32(ids) != checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum.")
    return ids
