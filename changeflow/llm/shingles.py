"""Word hashes and word shingles of many texts at once, as numpy arrays."""

from __future__ import annotations

import numpy as np

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)
PLACE = np.random.default_rng(11).integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (runs of anything but ASCII white space), and where each text's
    words begin, with the end."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    begins, ends = edges[::2], edges[1::2]
    sums = np.cumsum(BYTE_VALUE[data] * _power(BASE, len(data)))
    hashes = mix((sums[ends - 1] - sums[begins - 1]) * _power(BASE_INVERSE, len(data))[begins])
    text_at = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(begins, text_at)


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words."""
    n = len(words) - width + 1
    total = np.zeros(max(n, 0), np.uint64)
    for i in range(width if n > 0 else 0):
        total += words[i : i + n] * PLACE[i]
    return mix(total)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, A-Z in lower case. A text with fewer words than
    ``width`` has its whole word sequence as one shingle; one without words has none."""
    out = []
    for i in range(0, len(texts), 64):
        words, at = word_hashes([(t or "").encode("utf-8", "surrogatepass").translate(LOWER) for t in texts[i : i + 64]])
        for a, b in zip(at[:-1], at[1:]):
            n = b - a
            out.append(np.unique(windows(words[a:b], width)) if n >= width else windows(words[a:b], n) + np.uint64(n) if n else words[:0])
    return out
