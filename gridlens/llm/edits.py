"""Edit distances up to a limit, for many pairs of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BINS = 256  # counts of neighbouring characters kept for each text
PAIRS = 4096  # pairs whose counts are compared at a time
ANCHOR = 12  # characters that two texts must share to be lined up again
TOGETHER = 24  # so many pairs or more are faster to line up at once than one by one
REACHED = 1 << 18  # diagonals of all these pairs that are held at a time


def _alike(x: str, y: str, i: int, j: int) -> int:
    """Number of characters on which x from i and y from j agree."""
    n, size, most = 0, 16, min(len(x) - i, len(y) - j)
    while n + size <= most and x[i + n : i + n + size] == y[j + n : j + n + size]:
        n, size = n + size, 2 * size
    while size := size // 2:
        if n + size <= most and x[i + n : i + n + size] == y[j + n : j + n + size]:
            n += size
    return n


def _few_edits(x: str, y: str, allowed: int) -> bool:
    """Whether the nearest shared stretches, taken one after the other, line the texts up with so few edits; others may need fewer."""
    i = j = _alike(x, y, 0, 0)
    while allowed >= 0:
        for skipped in range(allowed + 1):
            if len(x) - i - skipped < ANCHOR:
                return max(len(x) - i, len(y) - j) <= allowed
            at = y.find(x[i + skipped : i + skipped + ANCHOR], j, j + allowed + ANCHOR)
            if at >= 0:
                break
        else:
            return False
        allowed -= max(skipped, at - j)
        i, j = i + skipped, at
        n = _alike(x, y, i, j)
        i, j = i + n, j + n
    return False


def edits_within(x: str, y: str, allowed: int) -> bool:
    """Whether at most ``allowed`` edits turn x into y.

    Each row of the table of distances is held in two integers, the bits of
    which tell where the distance grows and where it falls (Myers).
    """
    begin = _alike(x, y, 0, 0)
    x, y = x[begin:][::-1], y[begin:][::-1]
    end = _alike(x, y, 0, 0)
    x, y = x[end:], y[end:]
    if not x or not y:
        return len(x) + len(y) <= allowed
    places: dict[str, int] = {}
    for i, c in enumerate(x):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(x)) - 1, 1 << (len(x) - 1)
    grows, falls, distance, left = full, 0, len(x), len(y)
    for c in y:
        same = places.get(c, 0)
        across = (((same & grows) + grows) ^ grows) | same
        up, down = falls | (full & ~(across | grows)), grows & across
        if up & last:
            distance += 1
        elif down & last:
            distance -= 1
        left -= 1
        if distance - left > allowed:
            return False
        same |= falls
        up = up << 1 | 1
        grows, falls = (down << 1 | ~(same | up)) & full, up & same
    return distance <= allowed


class Texts:
    """The texts of a column with their lengths and counts of neighbouring characters."""

    def __init__(self, column: pa.Array):
        self.texts = [text.decode("utf-8", "replace") for text in column.cast(pa.binary()).to_pylist()]
        self.length = np.array([len(text) for text in self.texts], np.int64)
        codes = np.frombuffer("".join(self.texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        self.start = np.cumsum(self.length) - self.length
        # As many characters as fit a number, from each place on.
        bits = next(n for n in (8, 16, 32) if not len(codes) or int(codes.max()) >> n == 0)
        self.window, self.wide = np.append(codes, np.zeros(8, np.int64)).astype(np.uint64), 64 // bits
        self.code = self.window.astype(np.uint32)
        for n in (2**i for i in range(self.wide.bit_length() - 1)):
            self.window = self.window << np.uint64(n * bits) | np.append(self.window[n:], np.zeros(n, np.uint64))
        text = np.repeat(np.arange(len(self.length)), self.length)
        inside = np.flatnonzero(text[1:] == text[:-1])
        pair = (codes[inside] * 31 + codes[inside + 1] * 7) % BINS
        self.counts = np.bincount(text[inside] * BINS + pair, minlength=len(self.length) * BINS).reshape(-1, BINS).astype(np.int32)

    def surely_within(self, a: np.ndarray, b: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs of texts (a, b) are quickly seen to turn into each other by at most ``allowed`` edits, and which others may."""
        maybe = np.abs(self.length[a] - self.length[b]) <= allowed
        for near in np.array_split(np.flatnonzero(maybe), len(a) // PAIRS + 1):
            # An edit changes two pairs of neighbouring characters at most, in either text.
            maybe[near] = np.abs(self.counts[a[near]] - self.counts[b[near]]).sum(1) <= 4 * allowed[near]
        sure = np.zeros(len(a), bool)
        for i in np.flatnonzero(maybe):
            sure[i] = _few_edits(self.texts[a[i]], self.texts[b[i]], int(allowed[i]))
        return sure, maybe & ~sure

    def within(self, a: np.ndarray, b: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        """Which pairs of texts (a, b) turn into each other by at most ``allowed`` edits."""
        out, maybe = self.surely_within(a, b, allowed)
        left = np.flatnonzero(maybe)
        out[left] = self.lined_up(a[left], b[left], allowed[left])
        return out

    def lined_up(self, a: np.ndarray, b: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        """The same as within, without a quick look first: for pairs that need a full comparison."""
        out = np.zeros(len(a), bool)
        if len(a) < TOGETHER:
            for i in range(len(a)):
                out[i] = edits_within(self.texts[a[i]], self.texts[b[i]], int(allowed[i]))
            return out
        order = np.argsort(allowed, kind="stable")
        held = np.cumsum(2 * allowed[order] + 3) // REACHED
        for part in np.split(order, np.flatnonzero(np.diff(held)) + 1):
            out[part] = self._lined_up(a[part], b[part], allowed[part])
        return out

    def _lined_up(self, a: np.ndarray, b: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        """The same for all pairs at once, with one more edit at a time.

        For each diagonal of the table of distances, the furthest place in the
        first text is kept that so many edits reach (Ukkonen).
        """
        out, pair = np.zeros(len(a), bool), np.arange(len(a))
        x, y, m, n = self.start[a], self.start[b], self.length[a], self.length[b]
        most = int(allowed.max()) + 1
        reach = np.full((len(a), 2 * most + 1), -2 * most - 2)
        reach[:, most] = -1
        for edits in range(most):
            # The edits that are left must still lead to the last diagonal.
            spare = allowed[pair] - edits
            low, high = max(-edits, int((n - m - spare).min())), min(edits, int((n - m + spare).max()))
            diagonal = np.arange(low, high + 1)
            now = slice(most + low, most + high + 1)
            at = np.maximum(reach[:, now] + 1, reach[:, most + low - 1 : most + high])
            at = np.maximum(at, reach[:, most + low + 1 : most + high + 2] + 1)
            end = np.minimum(m[:, None], n[:, None] - diagonal)
            at = np.minimum(at, end)
            reach[:, now] = self._alike_from(at, (y - x)[:, None] + diagonal, x, end)
            found = reach[np.arange(len(pair)), np.clip(most + n - m, 0, 2 * most)] >= m
            out[pair[found]] = True
            stay = ~found & (spare > 0)
            if not stay.any():
                break
            if not stay.all():
                pair, x, y, m, n, reach = (v[stay] for v in (pair, x, y, m, n, reach))
        return out

    def _alike_from(self, at: np.ndarray, gap: np.ndarray, x: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Move every place on as long as both texts agree; gap: from a place in the first text to that in the second."""
        place = x[:, None] + at
        same = self.code.take(place, mode="clip") == self.code.take(place + gap, mode="clip")
        live = np.flatnonzero(same & (at >= 0) & (at < end))
        place, gap, most = place.ravel()[live], gap.ravel()[live], (end - at).ravel()[live]
        moved = np.ones(len(live), np.int64)
        for step, codes in ((self.wide, self.window), (1, self.code)):
            on = np.flatnonzero(moved + step <= most)
            while len(on):
                now = place[on] + moved[on]
                on = on[codes[now] == codes[now + gap[on]]]
                moved[on] += step
                on = on[moved[on] + step <= most[on]]
        at.ravel()[live] += moved
        return at
