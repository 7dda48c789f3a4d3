"""A small causal self-attention model in NumPy: it predicts each token from the ones before it.

One attention layer looks back over a window; a token enters together with the one before it. The
output goes in two steps, first to one of ``CLASSES`` classes of tokens, then to a member of that class, so that a
prediction costs two short softmaxes instead of one over the vocabulary. Tokens are numbered by frequency, 0 being
the end of a text, which also stands before its first token.
"""

from __future__ import annotations

import numpy as np

CLASSES, MEMBERS = 32, 32
TOKENS = CLASSES * MEMBERS
SIZE, KEYS, HIDDEN = 32, 8, 16
# Tokens of a window, and how many of them only give context to the rest, as the window before has scored them.
WINDOW, OVERLAP = 32, 4
# Windows that go through the layers together, to be scored and in one step of the fit.
BATCH, STEP = 512, 192
_LIMIT = np.float32(60)
_FUTURE = np.triu(np.ones((WINDOW, WINDOW), bool), 1)
_BACK = np.clip(np.subtract.outer(np.arange(WINDOW), np.arange(WINDOW)), 0, None)

Params = dict[str, np.ndarray]


def windows(lengths: np.ndarray, overlap: int = OVERLAP) -> tuple[np.ndarray, np.ndarray]:
    """Where in a row of texts with these lengths each window starts, and how many of its tokens have a score already.

    Each text's first window starts with it, and every token has exactly one window that scores it.
    """
    more = np.maximum(0, -(-(lengths - WINDOW) // (WINDOW - overlap)))
    text = np.repeat(np.arange(len(lengths)), more + 1)
    place = np.arange(len(text)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
    return (np.cumsum(lengths) - lengths)[text] + place * (WINDOW - overlap), np.where(place > 0, overlap, 0)


def _inputs(tokens: np.ndarray, lengths: np.ndarray, overlap: int = OVERLAP) -> tuple[np.ndarray, ...]:
    """The two tokens before each token, and where windows begin, where their texts end and what they have seen."""
    begins, seen = windows(lengths, overlap)
    first = np.cumsum(lengths) - lengths
    ends = np.cumsum(lengths)[np.searchsorted(first, begins, side="right") - 1]
    last, earlier = np.zeros_like(tokens), np.zeros_like(tokens)
    last[1:], earlier[2:] = tokens[:-1], tokens[:-2]
    # Before each text stands an end.
    last[first], earlier[first], earlier[(first + 1)[lengths > 1]] = 0, 0, 0
    return last, earlier, begins, ends, seen


def start(seed: int = 1) -> Params:
    rng = np.random.default_rng(seed)
    normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    return {
        "token": normal(TOKENS, SIZE, scale=0.3), "before": normal(TOKENS, SIZE, scale=0.3),
        "project": normal(SIZE, 2 * KEYS + SIZE, scale=SIZE**-0.5), "distance": np.zeros(WINDOW, np.float32),
        "hidden": normal(SIZE, HIDDEN, scale=SIZE**-0.5), "hidden_bias": np.zeros(HIDDEN, np.float32),
        "classes": normal(HIDDEN, CLASSES, scale=0.05), "members": normal(CLASSES, HIDDEN, MEMBERS, scale=0.05),
    }


def flat(p: Params) -> np.ndarray:
    """All parameters in a row."""
    return np.concatenate([v.ravel() for v in p.values()])


def shaped(values: np.ndarray) -> Params:
    """The parameters that :func:`flat` put in a row."""
    p = start()
    ends = np.cumsum([v.size for v in p.values()])
    return {k: part.reshape(v.shape).astype(np.float32) for (k, v), part in zip(p.items(), np.split(values, ends[:-1]))}


def _attend(p: Params, last: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, ...]:
    """State after attention for windows of inputs, and what the slopes need."""
    h = np.take(p["token"], last, axis=0)
    h += np.take(p["before"], earlier, axis=0)
    mixed = (h.reshape(-1, SIZE) @ p["project"]).reshape(*last.shape, -1)
    q, k, v = mixed[..., :KEYS], mixed[..., KEYS : 2 * KEYS], mixed[..., 2 * KEYS :]
    weight = q @ k.transpose(0, 2, 1)
    weight += np.where(_FUTURE, np.float32(-1e4), p["distance"][_BACK])  # later tokens are masked
    _softmax(weight)
    state = weight @ v
    state += h
    return state, h, q, k, v, weight


def _softmax(x: np.ndarray) -> np.ndarray:
    np.exp(np.minimum(x, _LIMIT, out=x), out=x)
    x *= (1 / (x @ np.ones(x.shape[-1], x.dtype)))[..., None]
    return x


def _log_softmax(z: np.ndarray, layer: np.ndarray, at: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Logarithm of one chosen softmax output of the layer in each row; ``room`` is overwritten."""
    x = np.matmul(z, layer, out=room[: z.shape[0] * layer.shape[1]].reshape(len(z), -1))
    np.minimum(x, _LIMIT, out=x)
    chosen = np.take(x.ravel(), np.arange(0, x.size, x.shape[1]) + at)
    return chosen - np.log(np.exp(x, out=x) @ np.ones(x.shape[1], np.float32))


def _by_class(target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which each class of targets is one stretch, and where the stretches begin and end."""
    own = (target // MEMBERS).astype(np.uint8)
    return np.argsort(own, kind="stable"), np.append(0, np.cumsum(np.bincount(own, minlength=CLASSES)))


def log_probabilities(p: Params, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural logarithm of each token's probability, given those before it in its text.

    ``tokens`` holds whole texts in a row, each with its end.
    """
    out = np.zeros(len(tokens), np.float32)
    if not len(tokens):
        return out
    last, earlier, begins, ends, seen = _inputs(tokens, lengths)
    # The values go straight to the hidden layer, so both layers' matrices are multiplied once.
    project = np.hstack([p["project"][:, : 2 * KEYS], p["project"][:, 2 * KEYS :] @ p["hidden"], p["hidden"]])
    distance = np.where(_FUTURE, np.float32(-1e4), p["distance"][_BACK])
    room = np.empty(BATCH * WINDOW * max(CLASSES, MEMBERS), np.float32)
    for i in range(0, len(begins), BATCH):
        at = begins[i : i + BATCH, None] + np.arange(WINDOW)
        real = at < ends[i : i + BATCH, None]
        real[:, :OVERLAP] &= seen[i : i + BATCH, None] == 0
        at = np.minimum(at, len(tokens) - 1)
        h = np.take(p["token"], last[at].ravel(), axis=0)
        h += np.take(p["before"], earlier[at].ravel(), axis=0)
        mixed = (h @ project).reshape(*at.shape, -1)
        weight = mixed[..., :KEYS] @ mixed[..., KEYS : 2 * KEYS].transpose(0, 2, 1)
        weight += distance
        np.exp(np.minimum(weight, _LIMIT, out=weight), out=weight)
        z = weight @ mixed[..., 2 * KEYS : 2 * KEYS + HIDDEN]
        z /= weight.sum(2, keepdims=True)
        z += mixed[..., 2 * KEYS + HIDDEN :]
        # From here on tokens stand by class, so each class is one stretch of rows.
        rows = np.flatnonzero(real)
        target = tokens[at.ravel()[rows]]
        order, cuts = _by_class(target)
        rows, target = rows[order], target[order]
        z = np.take(z.reshape(-1, HIDDEN), rows, axis=0)
        z += p["hidden_bias"]
        np.maximum(z, 0, out=z)
        z[:, 0] = 1
        found = _log_softmax(z, p["classes"], target // MEMBERS, room)
        for c in np.flatnonzero(np.diff(cuts)).tolist():
            part = slice(cuts[c], cuts[c + 1])
            found[part] += _log_softmax(z[part], p["members"][c], target[part] % MEMBERS, room)
        out[at.ravel()[rows]] = found
    return out


def _sums(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows of each token."""
    count = np.bincount(ids.ravel(), minlength=TOKENS)
    found = np.flatnonzero(count)
    out = np.zeros((TOKENS, rows.shape[1]), rows.dtype)
    order = np.argsort(ids.ravel().astype(np.int16), kind="stable")
    out[found] = np.add.reduceat(np.take(rows, order, axis=0), (np.cumsum(count) - count)[found])
    return out


def _slopes(p: Params, last: np.ndarray, earlier: np.ndarray, target: np.ndarray, real: np.ndarray) -> Params:
    """Gradient of the mean loss over the real targets of some windows."""
    state, h, q, k, v, weight = _attend(p, last, earlier)
    rows = np.flatnonzero(real)
    y = target.ravel()[rows]
    order, cuts = _by_class(y)
    rows, y = rows[order], y[order]
    s, place = np.take(state.reshape(-1, SIZE), rows, axis=0), np.arange(len(rows))
    z = s @ p["hidden"]
    z += p["hidden_bias"]
    np.maximum(z, 0, out=z)
    z[:, 0] = 1  # what follows needs no offsets
    error = _softmax(z @ p["classes"])
    error.ravel()[place * CLASSES + y // MEMBERS] -= 1
    g: Params = {"classes": z.T @ error, "members": np.zeros_like(p["members"])}
    back = error @ p["classes"].T
    stretches = [(c, slice(cuts[c], cuts[c + 1])) for c in np.flatnonzero(np.diff(cuts)).tolist()]
    error = np.empty((len(rows), MEMBERS), z.dtype)
    for c, part in stretches:
        np.matmul(z[part], p["members"][c], out=error[part])
    _softmax(error).ravel()[place * MEMBERS + y % MEMBERS] -= 1
    for c, part in stretches:
        np.matmul(z[part].T, error[part], out=g["members"][c])
        back[part] += error[part] @ p["members"][c].T
    back *= z > 0
    back[:, 0] = 0
    g["hidden"], g["hidden_bias"] = s.T @ back, back.sum(0)
    d = np.zeros((last.size, SIZE), z.dtype)
    d[rows] = back @ p["hidden"].T
    own = d.reshape(h.shape)
    dw = own @ np.ascontiguousarray(v.transpose(0, 2, 1))
    dw *= weight
    dw -= weight * (dw @ np.ones(WINDOW, dw.dtype))[..., None]
    g["distance"] = np.bincount(_BACK.ravel(), dw.sum(0).ravel() * ~_FUTURE.ravel(), minlength=WINDOW).astype(z.dtype)
    mixed = np.concatenate([dw @ k, dw.transpose(0, 2, 1) @ q, weight.transpose(0, 2, 1) @ own], axis=2).reshape(-1, 2 * KEYS + SIZE)
    g["project"] = h.reshape(-1, SIZE).T @ mixed
    d += mixed @ p["project"].T
    g["token"], g["before"] = _sums(last, d), _sums(earlier, d)
    for slope in g.values():
        slope /= max(1, len(rows))
    return g


def fit(p: Params, tokens: np.ndarray, lengths: np.ndarray, rate: float, passes: int = 1, seed: int = 1) -> Params:
    """Improve ``p`` by Adam on whole texts in a row: every token is predicted once in each pass."""
    p, rng = {k: v.copy() for k, v in p.items()}, np.random.default_rng(seed)
    if not len(tokens):
        return p
    last, earlier, begins, ends, _ = _inputs(tokens, lengths, 0)
    speed, spread = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    order = np.concatenate([rng.permutation(len(begins)) for _ in range(passes)])
    for step, i in enumerate(range(0, len(order), STEP), 1):
        own = order[i : i + STEP]
        at = begins[own, None] + np.arange(WINDOW)
        real, at = at < ends[own, None], np.minimum(at, len(tokens) - 1)
        pace = np.float32(rate * min(1, step / 20) / (1 - 0.9**step))
        for k, g in _slopes(p, last[at], earlier[at], tokens[at], real).items():
            speed[k] += np.float32(0.1) * (g - speed[k])
            spread[k] += np.float32(0.01) * (g * g - spread[k])
            p[k] -= pace * speed[k] / (np.sqrt(spread[k] / np.float32(1 - 0.99**step)) + np.float32(1e-8))
    return p
