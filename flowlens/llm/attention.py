"""A small causal self-attention model over subword ids, in numpy.

One attention layer with learned distance biases reads up to ``2 * STRIDE - 1``
symbols and predicts the next one in two steps, its class and then its place
in the class, so a prediction compares ``CLASSES + MEMBERS`` outcomes instead
of their product. Frequent subwords are symbols of their own. The others share
symbols, by frequency and by whether they begin a word, and follow the corpus
counts within one.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

#: Symbols that one window scores; it sees as many more before them.
STRIDE = 16
WIDTH = 32
CLASSES = MEMBERS = 32
#: Symbols shared by rarer subwords, for word beginnings and for the rest.
BANDS = 16
#: What stands before a text; symbols count from 1. Nothing is learned where it is the target.
START = 0

#: Scores are cut off here, so that their exponentials sum up within 32-bit floats.
LARGEST = np.float32(60)

#: Rows multiplied at once. Larger products start threads of their own in numpy,
#: which then compete with the other tasks of the machine.
ROWS = 256

_AHEAD = np.arange(STRIDE)[:, None] + STRIDE - 1 - np.arange(2 * STRIDE - 1)[None, :]
_DISTANCE, _FUTURE = np.maximum(_AHEAD, 0), _AHEAD < 0
_ONES = np.ones((2 * STRIDE - 1, 1), np.float32)


@dataclass
class Alphabet:
    """The symbol of each subword id, and its log-probability within the symbol."""

    symbol: np.ndarray
    within: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, begins: np.ndarray) -> Alphabet:
        """``counts`` by id over the training corpus; ``begins`` marks word beginnings."""
        n_own = CLASSES * MEMBERS - 2 * BANDS
        order = np.argsort(-counts, kind="stable")
        own, rest = order[:n_own], order[n_own:]
        symbol = np.empty(len(counts), np.int64)
        symbol[own[np.argsort(begins[own], kind="stable")]] = np.arange(1, len(own) + 1)
        for kind in (0, 1):
            part = rest[begins[rest] == kind]
            mass = np.cumsum(counts[part] + 0.5)
            band = np.minimum(mass / mass[-1:] * BANDS, BANDS - 1).astype(np.int64)
            symbol[part] = 1 + n_own + kind * BANDS + band
        weight = counts + 0.5
        return cls(symbol, np.log(weight / np.bincount(symbol, weight)[symbol]))


def windows(symbols: np.ndarray, sizes: np.ndarray, fill: int = 1) -> np.ndarray:
    """Overlapping windows of texts: ``STRIDE`` new symbols each, after those before them.

    ``symbols`` holds the texts end to end and ``sizes`` their lengths, none of
    them 0. The last window of a text is filled up with ``fill``.
    """
    n_rows = -(-sizes // STRIDE)
    first = np.cumsum(n_rows) - n_rows
    moved = first * STRIDE - (np.cumsum(sizes) - sizes)
    rows = np.full(n_rows.sum() * STRIDE, fill, symbols.dtype)
    rows[np.arange(len(symbols)) + np.repeat(moved, sizes)] = symbols
    rows = rows.reshape(-1, STRIDE)
    before = np.roll(rows, 1, axis=0)
    before[first] = START
    return np.hstack([before, rows])


def _times(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """``rows @ matrix`` on the task's own core."""
    out = np.empty((len(rows), *matrix.shape[1:]), np.float32)
    for i in range(0, len(rows), ROWS):
        np.matmul(rows[i:i + ROWS], matrix, out=out[i:i + ROWS])
    return out


def _summed_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left.T @ right`` on the task's own core."""
    return sum(left[i:i + ROWS].T @ right[i:i + ROWS] for i in range(0, len(left), ROWS))


def _by_class(places: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """Order of ``places`` by class, each one's place in its class, and (class, start, end)."""
    group, member = places // MEMBERS, places % MEMBERS
    order = np.argsort(group.astype(np.uint8), kind="stable")
    ends = np.cumsum(np.bincount(group)).tolist()
    return order, member, [(c, a, b) for c, (a, b) in enumerate(zip([0, *ends], ends)) if b > a]


def _summed_by(symbols: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of ``values`` (last axis kept) for each symbol."""
    order, member, parts = _by_class(symbols.ravel())
    values = values.reshape(len(order), -1).take(order, axis=0)
    marks = np.eye(MEMBERS, dtype=np.float32).take(member[order], axis=0)
    out = np.zeros((CLASSES + 1, MEMBERS, values.shape[1]), np.float32)
    for c, a, b in parts:
        out[c] = _summed_products(marks[a:b], values[a:b])
    return out.reshape(-1, values.shape[1])[:1 + CLASSES * MEMBERS]


def _shares(logits: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis, in place."""
    np.exp(np.clip(logits, -LARGEST, LARGEST, out=logits), out=logits)
    logits /= _times(logits, np.ones((logits.shape[1], 1), np.float32))
    return logits


def _log_share(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log-probability of the chosen column of each row; overwrites ``logits``."""
    np.minimum(logits, LARGEST, out=logits)
    own = logits[np.arange(len(logits)), chosen]
    np.exp(logits, out=logits)
    return own - np.log(_times(logits, np.ones(logits.shape[1], np.float32)))


SHAPES = {"embed": (1 + CLASSES * MEMBERS, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
          "value": (WIDTH, WIDTH), "classes": (WIDTH, CLASSES), "members": (CLASSES, WIDTH, MEMBERS),
          "distance": (2 * STRIDE - 1,), "class_bias": (CLASSES,), "member_bias": (CLASSES, MEMBERS)}
_ENDS = np.cumsum([np.prod(shape) for shape in SHAPES.values()])


class AttentionModel:
    """Parameters of the model and their training.

    ``state`` holds all parameters in its first row and the optimiser's two
    running means in the others, so models trained apart can be averaged.
    """

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.state = np.zeros((3, _ENDS[-1]), np.float32)
        for name, part in self.p.items():
            if name != "distance" and not name.endswith("bias"):
                part[:] = rng.normal(size=part.shape) / np.sqrt(WIDTH)

    @property
    def p(self) -> dict[str, np.ndarray]:
        """The parameters by name, as views of ``state``."""
        return {name: part.reshape(shape) for (name, shape), part in
                zip(SHAPES.items(), np.split(self.state[0], _ENDS[:-1]))}

    def _attend(self, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """What windows hold and ask, their attention weights, and what these read.

        Queries meet keys, and values are formed, in products with the
        symbols' own embeddings, so that each symbol is looked up only once.
        """
        p = self.p
        seen = p["embed"].take(rows[:, :-1], axis=0)
        asked = seen[:, STRIDE - 1:] @ (p["query"] @ p["key"].T)
        weights = asked @ seen.transpose(0, 2, 1)
        np.exp(np.clip(weights, -LARGEST, LARGEST, out=weights), out=weights)
        weights *= np.where(_FUTURE, np.float32(0), np.exp(p["distance"])[_DISTANCE])
        weights /= weights @ _ONES
        return seen, asked, weights, weights @ seen

    def _gradient(self, rows: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy over the windows' new symbols."""
        p = self.p
        seen, asked, a, read = self._attend(rows)
        late = seen[:, STRIDE - 1:]
        hidden = late + read @ p["value"]
        targets = rows[:, STRIDE:].ravel()
        real = np.flatnonzero(targets != START)
        order, member, places = _by_class(targets[real] - 1)
        real, member = real[order], member[order]
        h = hidden.reshape(-1, WIDTH).take(real, axis=0)
        wrong = _shares(_times(h, p["classes"]) + p["class_bias"])
        for c, start, end in places:
            wrong[start:end, c] -= 1
        slope = {"classes": _summed_products(h, wrong), "class_bias": wrong.sum(axis=0),
                 "members": np.zeros_like(p["members"]),
                 "member_bias": np.zeros_like(p["member_bias"])}
        dh = _times(wrong, p["classes"].T)
        for c, start, end in places:
            np.add(_times(h[start:end], p["members"][c]), p["member_bias"][c], out=wrong[start:end])
        wrong = _shares(wrong)
        wrong[np.arange(len(h)), member] -= 1
        for c, start, end in places:
            part = wrong[start:end]
            slope["members"][c] = _summed_products(h[start:end], part)
            slope["member_bias"][c] = part.sum(axis=0)
            dh[start:end] += _times(part, p["members"][c].T)
        for name in ("classes", "class_bias", "members", "member_bias"):
            slope[name] /= max(1, len(h))
        dh /= max(1, len(h))
        back = np.zeros((len(targets), WIDTH), np.float32)
        back[real] = dh
        dh = back.reshape(hidden.shape)
        da = dh @ p["value"].T
        ds = da @ seen.transpose(0, 2, 1)
        ds *= a
        ds -= a * (ds @ _ONES)
        dq = ds @ seen
        back = ds.transpose(0, 2, 1) @ asked
        back += a.transpose(0, 2, 1) @ da
        back[:, STRIDE - 1:] += dh + dq @ (p["key"] @ p["query"].T)
        slope["embed"] = _summed_by(rows[:, :-1], back)
        slope["value"] = _summed_products(read.reshape(-1, WIDTH), dh.reshape(-1, WIDTH))
        both = _summed_products(late.reshape(-1, WIDTH), dq.reshape(-1, WIDTH))
        slope["query"], slope["key"] = both @ p["key"], both.T @ p["query"]
        slope["distance"] = np.bincount(_DISTANCE[~_FUTURE], ds.sum(axis=0)[~_FUTURE],
                                        2 * STRIDE - 1)
        return slope

    def train(self, batches: Iterable[np.ndarray], done: int = 0, rate: float = 0.02,
              decay: float = 0.05) -> int:
        """Adam with weight decay, one step for each batch of ``windows``.

        ``done`` is the number of steps that ``state`` has behind it. Returns
        that number after the last batch.
        """
        weights, first, second = self.state
        for rows in batches:
            done += 1
            slope = self._gradient(rows)
            g = np.concatenate([slope[name].ravel() for name in SHAPES]).astype(np.float32)
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            weights *= 1 - rate * decay
            weights -= rate / (1 - 0.9**done) * first / (np.sqrt(second / (1 - 0.99**done)) + 1e-8)
        return done

    def log_probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Natural log-probability of every window's new symbols, row by row."""
        p = self.p
        out = [np.zeros(0, np.float32)]
        for i in range(0, len(rows), ROWS):
            part = rows[i:i + ROWS]
            order, member, places = _by_class(part[:, STRIDE:].ravel() - 1)
            seen, _, _, read = self._attend(part)
            h = (seen[:, STRIDE - 1:] + read @ p["value"]).reshape(-1, WIDTH).take(order, axis=0)
            group = np.repeat([c for c, _, _ in places], [b - a for _, a, b in places])
            inner = np.empty((len(h), MEMBERS), np.float32)
            for c, a, b in places:
                np.add(_times(h[a:b], p["members"][c]), p["member_bias"][c], out=inner[a:b])
            logs = np.empty(len(h), np.float32)
            logs[order] = (_log_share(_times(h, p["classes"]) + p["class_bias"], group)
                           + _log_share(inner, member[order]))
            out.append(logs)
        return np.concatenate(out)
