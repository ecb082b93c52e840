"""Word shingles and SetSketch registers of texts, in numpy over whole batches.

A register holds the smallest of the random exponential values that it assigns to the elements
of a set, on an exponentially spaced scale. Registers of a union are the maxima of the parts'
registers, and two sets agree in a register about as often as they overlap.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

# Scale of the registers: base near 1 keeps them as telling as plain minima; the rate is the
# parameter of the exponential values, and with 16 bits no set is too large for the scale.
BASE = 1.001
RATE = 20.0

_RNG = np.random.default_rng(0x5E75)
_BYTE_NAMES = _RNG.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_BLOCK = 60_000  # shingles hashed at once, so that the work stays in the processor's cache


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=4)
def _power_table(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base, dtype=np.uint64)]), dtype=np.uint64)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return _power_table(int(base), 1 << max(20, (n - 1).bit_length()))[:n]


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The set of hashed ``words``-word shingles of each text, sorted.

    A-Z are lower-cased; words are runs of anything but blank, tab, line breaks, vertical tab and
    form feed. A text with fewer words has its whole sequence as the only shingle; one without
    words, and null, has none.
    """
    texts = pa.concat_arrays([texts.cast(pa.large_string())]).fill_null("")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or edges[-1] == edges[0]:
        return [np.empty(0, dtype=np.uint64)] * len(texts)
    raw = np.frombuffer(data, dtype=np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    raw = raw + np.uint8(32) * ((raw >= 65) & (raw <= 90))
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    fresh = np.ones(len(raw) + 1, dtype=bool)  # no word goes on from the character before
    fresh[1:-1] = ~inside[:-1]
    fresh[edges] = True
    starts = np.flatnonzero(inside & fresh[:-1])
    stops = np.flatnonzero(inside & (fresh[1:] | ~np.append(inside[1:], False))) + 1
    running = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_NAMES[raw] * _powers(_STEP, len(raw)), dtype=np.uint64)])
    named = mix((running[stops] - running[starts]) * _powers(_STEP_BACK, len(raw))[starts] + (stops - starts).astype(np.uint64))
    first = np.searchsorted(starts, edges)
    last = np.repeat(first[1:], np.diff(first))  # the end of the text that each word belongs to
    at = np.arange(len(named))
    padded = np.concatenate([named, np.zeros(words, dtype=np.uint64)])
    hashed = np.zeros(len(named), dtype=np.uint64)
    for k in range(words):
        hashed = hashed * _STEP + np.where(at + k < last, padded[k : k + len(named)], np.uint64(0))
    hashed = mix(hashed)
    sets = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        own = np.sort(hashed[begin : max(end - words + 1, min(begin + 1, end))])
        sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return sets


def set_digest(shingles: np.ndarray) -> bytes:
    """A 128-bit name of a set, equal for equal sets."""
    return mix(shingles).sum(dtype=np.uint64).tobytes() + mix(shingles ^ _STEP).sum(dtype=np.uint64).tobytes()


def registers(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` SetSketch registers for each set, as 16-bit numbers; all 0 for empty sets."""
    factors = np.random.default_rng(count).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full((len(sets), count), np.iinfo(np.uint64).max, dtype=np.uint64)
    filled = [i for i, s in enumerate(sets) if len(s)]
    group: list[int] = []
    size = 0
    for i in filled:
        group.append(i)
        size += len(sets[i])
        if size >= _BLOCK or i == filled[-1]:
            joined = np.concatenate([sets[j] for j in group])
            starts = np.cumsum([0, *[len(sets[j]) for j in group[:-1]]])
            for k, factor in enumerate(factors):
                least[group, k] = np.minimum.reduceat(joined * factor, starts)
            group, size = [], 0
    uniform = (least.astype(np.float64) + 1.0) / 2.0**64
    with np.errstate(divide="ignore"):
        smallest = -np.log1p(-np.minimum(uniform, 1 - 2.0**-53)) / RATE
    scaled = np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 65535).astype(np.uint16)
    scaled[[i for i, s in enumerate(sets) if not len(s)]] = 0
    return scaled


def support(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, least: float) -> np.ndarray:
    """How far the registers of pairs of sets speak against a similarity of at least ``least``.

    The counts of registers in which a is higher, b is higher, or both agree have a joint
    likelihood for every similarity. Returned is the difference between the highest log-likelihood
    and the highest one from ``least`` on: 0 where such a similarity is the likeliest.
    """
    higher, lower = (a > b).sum(axis=1), (a < b).sum(axis=1)
    part_a = size_a / (size_a + size_b)
    grid = np.linspace(0, 1, 101)
    most = np.minimum(part_a, 1 - part_a) / np.maximum(part_a, 1 - part_a)  # smaller over larger set
    best = np.full(len(a), -np.inf)
    best_similar = np.full(len(a), -np.inf)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    for similarity in grid:
        j = np.minimum(similarity, most)
        up, down = chance(part_a - (1 - part_a) * j), chance(1 - part_a - part_a * j)
        same = np.maximum(1 - up - down, 1e-6)
        value = higher * np.log(np.maximum(up, 1e-6)) + lower * np.log(np.maximum(down, 1e-6))
        value = value + (a.shape[1] - higher - lower) * np.log(same)
        best = np.maximum(best, value)
        if similarity >= least - 1e-9:
            best_similar = np.maximum(best_similar, value)
    return best - best_similar
