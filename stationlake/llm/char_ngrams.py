"""Character n-grams over one small fixed alphabet, shared by the language models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: 0 and 1-26: other control bytes and a-z in either case; 27 digits, 28 white space, 29 full stops and commas,
#: 30 other ASCII, 31 first bytes of longer characters, 32-39 their later bytes by the last three bits.
SYMBOLS = 40
_SYMBOL = np.array(
    [
        32 + (b & 7) if 0x80 <= b < 0xC0 else 31 if b >= 0xC0 else 27 if chr(b).isdigit() else (b | 32) - 96 if chr(b).isalpha()
        else 28 if chr(b).isspace() else 29 if chr(b) in ".," else 30 if b > 32 else 0
        for b in range(256)
    ],
    np.int32,
)
BLOCK_BYTES = 1 << 20
#: How strongly a model leans on the next shorter context.
SMOOTHING = 5.0


def ngrams(text: str | None, order: int) -> Iterator[np.ndarray]:
    """Numbers of all n-grams of a whole text, one for each byte, in blocks. The text begins after white space."""
    data = b" " * (order - 1) + (text or "").encode()
    for at in range(0, len(data) - order + 1, BLOCK_BYTES):
        symbols = _SYMBOL[np.frombuffer(data[at : at + BLOCK_BYTES + order - 1], np.uint8)]
        size = len(symbols) - order + 1
        grams = symbols[:size].copy()
        for i in range(1, order):
            grams *= SYMBOLS
            grams += symbols[i : i + size]
        yield grams


def losses(counts: np.ndarray, order: int) -> np.ndarray:
    """The loss, in nats, of each n-gram's last symbol after the others, smoothed by shorter contexts."""
    counts = counts.reshape((SYMBOLS,) * order).astype(np.float64)
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for length in range(1, order + 1):
        own = counts.sum(tuple(range(order - length)))
        chance = (own + SMOOTHING * chance) / (own.sum(-1, keepdims=True) + SMOOTHING)
    return -np.log(chance).ravel().astype(np.float32)
