"""A small causal self-attention language model, trained and run in numpy.

Each position attends to those before it in its window, by content and by
distance; the result and the position's own subword give a hidden layer, which
predicts the next subword in two steps: its group, then its place in the group.
Groups hold subwords of like frequency.  The last place of the last group stands
for all rarer ones, divided by smoothed frequency, so every sequence of subwords
has a probability.  Two short softmaxes cost a fraction of one over all classes.

Texts can be spread over many tasks: training goes in rounds.  In each, every
task improves the same weights on its own windows, and the results' average
starts the next round.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

#: A window scores its last half; the first half is context that the window before has scored.
WINDOW = 32
STRIDE = WINDOW // 2
GROUPS, MEMBERS = 32, 32
CLASSES = GROUPS * MEMBERS - 1
INPUTS = 2047
WIDTH, HEAD, HIDDEN = 32, 16, 32
BATCH = 128
ROUNDS = 12
#: Windows that a model is trained on at least; those of a small corpus come up several times.
LEAST_WINDOWS = 1_200 * BATCH
RATE = 0.015
HIGHEST = np.float32(80)


class AttentionModel(NamedTuple):
    """`input_of` and `class_of` number subwords; `log_share` is a subword's share in its class."""

    weights: dict[str, np.ndarray]
    input_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray


def _numbered(counts: np.ndarray, most: int) -> np.ndarray:
    """The `most` frequent subwords as 0, 1, ...; all others get the number `most`."""
    numbers = np.full(len(counts), most, np.int32)
    top = np.argsort(-counts, kind="stable")[:most]
    numbers[top] = np.arange(len(top))
    return numbers


def _distance_bias(distances: np.ndarray, queries: int) -> np.ndarray:
    """What distance adds to attention, for the last `queries` positions of a window; later positions are masked."""
    behind = np.arange(WINDOW - queries, WINDOW)[:, None] - np.arange(WINDOW)[None, :]
    return np.where(behind >= 0, distances[np.maximum(behind, 0)], np.float32(-1e9)).astype(np.float32)


def _keep_freed_memory() -> None:
    """Let the C library reuse what a batch frees; it does so once a large block was freed.

    Otherwise memory goes back to the system after each batch, and getting it again takes a third of the time.
    """
    np.empty(30 << 20, np.uint8)


def _sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, kept as an axis of length 1; a product with ones is faster than adding up short rows."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones((x.shape[-1], 1), np.float32)).reshape(*x.shape[:-1], 1)


def _exp(x: np.ndarray) -> np.ndarray:
    """Exponentials in place, of at most `HIGHEST`."""
    if x.size and x.max() > HIGHEST:
        np.minimum(x, HIGHEST, out=x)
    return np.exp(x, out=x)


def _sums_by_run(x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows; a sum starts at each of `first`.  Two columns are added as one complex number, which takes half as many steps."""
    return np.add.reduceat(x.view(np.complex64), first).view(np.float32)


def _group_bounds(groups: np.ndarray) -> list[tuple[int, int, int]]:
    """(group, first row, row after the last) of all groups that occur in a sorted array."""
    bounds = np.searchsorted(groups, np.arange(GROUPS + 1)).tolist()
    return [(group, a, b) for group, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]


def _with_bias(out: np.ndarray, bias: np.ndarray) -> np.ndarray:
    return np.concatenate([out, bias[..., None, :]], axis=-2).astype(np.float32)


def _initial(random: np.random.Generator, class_counts: np.ndarray) -> dict[str, np.ndarray]:
    def normal(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

    counts = class_counts.reshape(GROUPS, MEMBERS) + 0.5
    group, member = normal(HIDDEN, GROUPS) * np.float32(0.3), normal(GROUPS, HIDDEN, MEMBERS) * np.float32(0.3)
    return {
        "embed": random.standard_normal((INPUTS + 1, WIDTH)).astype(np.float32) * np.float32(0.3),
        # What a subword gives by itself: query, key, value and its part of the hidden layer.
        "own": normal(WIDTH, 3 * HEAD + HIDDEN), "own_bias": np.zeros(3 * HEAD + HIDDEN, np.float32),
        "distance": np.linspace(0, -2, WINDOW).astype(np.float32),
        "context": normal(HEAD, HIDDEN),
        # The last row of either is the bias.
        "group": _with_bias(group, np.log(counts.sum(axis=1) / counts.sum())),
        "member": _with_bias(member, np.log(counts / counts.sum(axis=1, keepdims=True))),
    }


def _gradients(w: dict[str, np.ndarray], inputs: np.ndarray, classes: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the summed loss over a batch of whole windows."""
    rows, scale = inputs.size, np.float32(1 / np.sqrt(HEAD))
    # What a subword gives by itself is worked out once for all its places.
    order = np.argsort(inputs.ravel().astype(np.int16), kind="stable")
    sorted_inputs = inputs.ravel()[order]
    first = np.flatnonzero(np.diff(sorted_inputs, prepend=-1))
    used = sorted_inputs[first]
    number = np.empty(rows, np.int64)
    number[order] = np.repeat(np.arange(len(used)), np.diff(first, append=rows))
    x = w["embed"][used]
    by_itself = x @ w["own"] + w["own_bias"]
    by_itself[:, :HEAD] *= scale
    windows = by_itself[:, : 3 * HEAD].take(number, axis=0).reshape(*inputs.shape, -1)
    q, k, v = (windows[..., i * HEAD : (i + 1) * HEAD] for i in range(3))
    # Keys, values and a row of ones with places along the last axis, as products with them are faster so.
    across = np.ones((len(inputs), 2 * HEAD + 1, WINDOW), np.float32)
    across[:, :-1] = windows[..., HEAD:].transpose(0, 2, 1)
    look = q @ across[:, :HEAD]
    look += _distance_bias(w["distance"], WINDOW)
    look = _exp(look)
    # Attention stays undivided by its sum; what goes in or out of it is divided instead, which is shorter.
    share = 1 / _sums(look).reshape(rows, 1)
    seen = (look @ v).reshape(rows, HEAD)
    seen *= share
    hidden = seen @ w["context"]
    hidden += by_itself[:, 3 * HEAD :].take(number, axis=0)
    np.tanh(hidden, out=hidden)

    # The output layer goes through its rows by group; a row has its odds of groups, then of the group's members.
    by_group = np.argsort(classes.ravel().astype(np.int16), kind="stable")
    groups, members = np.divmod(classes.ravel()[by_group], MEMBERS)
    flat = np.ones((rows, HIDDEN + 1), np.float32)
    flat[:, :HIDDEN] = hidden.take(by_group, axis=0)
    layers = np.concatenate([np.broadcast_to(w["group"], (GROUPS, HIDDEN + 1, GROUPS)), w["member"]], axis=2)
    error = np.empty((rows, GROUPS + MEMBERS), np.float32)
    parts = _group_bounds(groups)
    for group, a, b in parts:
        np.matmul(flat[a:b], layers[group], out=error[a:b])
    odds = _exp(error).reshape(2 * rows, MEMBERS)
    odds *= 1 / _sums(odds)
    odds.ravel()[np.arange(0, odds.size, MEMBERS) + np.column_stack([groups, members]).ravel()] -= 1
    to_layers, to_flat = np.zeros_like(layers), np.empty((rows, HIDDEN), np.float32)
    for group, a, b in parts:
        np.matmul(flat[a:b].T, error[a:b], out=to_layers[group])
        np.matmul(error[a:b], layers[group, :HIDDEN].T, out=to_flat[a:b])
    place = np.empty(rows, np.int64)
    place[by_group] = np.arange(rows)
    hidden *= hidden
    to_hidden = np.subtract(1, hidden, out=hidden)
    to_hidden *= to_flat.take(place, axis=0)

    to_seen = np.empty((rows, HEAD + 1), np.float32)
    np.multiply(to_hidden @ w["context"].T, share, out=to_seen[:, :HEAD])
    to_seen[:, HEAD:] = -_sums(to_seen[:, :HEAD] * seen)
    to_seen = to_seen.reshape(*inputs.shape, -1)
    to_look = to_seen @ across[:, HEAD:]
    to_look *= look
    to_own = np.empty((rows, 3 * HEAD + HIDDEN), np.float32)
    to_own[:, 3 * HEAD :] = to_hidden
    to_windows = to_own.reshape(*inputs.shape, -1)
    np.matmul(to_look, k, out=to_windows[..., :HEAD])
    np.matmul(to_look.transpose(0, 2, 1), q, out=to_windows[..., HEAD : 2 * HEAD])
    np.matmul(look.transpose(0, 2, 1), to_seen[..., :HEAD], out=to_windows[..., 2 * HEAD : 3 * HEAD])
    to_used = _sums_by_run(to_own.take(order, axis=0), first)
    to_used[:, :HEAD] *= scale
    to_embed = np.zeros_like(w["embed"])
    to_embed[used] = to_used @ w["own"].T
    by_distance = np.ones(len(inputs), np.float32) @ to_look.reshape(len(inputs), -1)
    behind = (np.arange(WINDOW)[:, None] - np.arange(WINDOW)[None, :]).ravel()
    return {
        "embed": to_embed, "own": x.T @ to_used, "own_bias": to_used.sum(axis=0),
        "distance": np.bincount(behind[behind >= 0], weights=by_distance[behind >= 0], minlength=WINDOW).astype(np.float32),
        "context": seen.T @ to_hidden,
        "group": to_layers[..., :GROUPS].sum(axis=0), "member": to_layers[..., GROUPS:],
    }


class Progress(NamedTuple):
    """Weights in training, from `windows` windows and after `steps` steps.

    Adam's running means aren't part of it: every round starts its own, so that tasks only send weights.
    """

    weights: dict[str, np.ndarray]
    steps: float
    windows: int


def untrained(counts: np.ndarray, seed: int = 7) -> AttentionModel:
    """A model that knows how often each subword occurs, and nothing of contexts."""
    input_of, class_of = _numbered(counts, INPUTS), _numbered(counts, CLASSES)
    class_counts = np.bincount(class_of, weights=counts, minlength=CLASSES + 1)
    smooth = counts + 0.5
    shares = np.bincount(class_of, weights=smooth, minlength=CLASSES + 1)
    weights = _initial(np.random.default_rng(seed), class_counts)
    none = (shares == 0).reshape(GROUPS, MEMBERS)
    weights["member"][:, -1][none] = -1e4
    weights["group"][-1, none.all(axis=1)] = -1e4
    return AttentionModel(weights, input_of, class_of, np.log(smooth / shares[class_of]))


def beginning(model: AttentionModel) -> Progress:
    return Progress(model.weights, 0, 0)


def average(parts: Iterable[Progress]) -> Progress | None:
    """The mean of what tasks learned, by their windows; None without any."""
    total, windows = None, 0
    for part in parts:
        if total is None:
            total, windows = part, part.windows
            continue
        windows += part.windows
        share = np.float32(part.windows / windows)
        mixed = {name: x + share * (part.weights[name] - x) for name, x in total.weights.items()}
        total = Progress(mixed, total.steps + float(share) * (part.steps - total.steps), windows)
    return total


def improve(progress: Progress, model: AttentionModel, texts: Iterable[np.ndarray], number: int, passes: float = 1) -> Progress:
    """Round `number` of `ROUNDS`: Adam on this round's part of the windows of `texts`, with a rate that falls over all rounds.

    Each of `texts` holds the subwords of one or more whole texts in a row.
    After all rounds every window has come up `passes` times.
    """
    # All weights stand in one array, so that a step is a few operations; `weights` are views of its parts.
    every = np.concatenate([x.ravel() for x in progress.weights.values()])
    ends = np.cumsum([x.size for x in progress.weights.values()])
    weights = {name: part.reshape(x.shape) for (name, x), part in zip(progress.weights.items(), np.split(every, ends[:-1]))}
    first, second = np.zeros_like(every), np.zeros_like(every)
    steps, done = 0, 0
    _keep_freed_memory()
    for ids in texts:
        count = -(-len(ids) // WINDOW)
        start, end = (int(count * passes * x / ROUNDS) for x in (number, number + 1))
        if end <= start:
            continue
        order = np.random.default_rng(count).permutation(count)
        turns = np.arange(start, end)
        # Later passes cut the windows elsewhere; the last window goes on at the beginning.
        places = order[turns % count] * WINDOW + turns // count * 11
        batches = np.array_split(places, -(-len(places) // BATCH))
        for i, some in enumerate(batches):
            at = (some[:, None] + np.arange(WINDOW)) % len(ids)
            steps += 1
            now = RATE * (1 - (number + i / len(batches)) / ROUNDS) * min(1, (progress.steps + steps) / 100)
            grads = _gradients(weights, model.input_of[ids[at - 1]], model.class_of[ids[at]])
            grad = np.concatenate([grads[name].ravel() for name in weights])
            # The running means are 10 and 100 times as large as Adam's, which saves scaling each gradient.
            first *= np.float32(0.9)
            first += grad
            grad *= grad
            second *= np.float32(0.99)
            second += grad
            size = np.sqrt(second, out=grad)
            size += np.float32(1e-4)
            change = np.divide(first, size, out=size)
            change *= np.float32(now * np.sqrt(1 - 0.99**steps) / (1 - 0.9**steps))
            every -= change
        done += len(places)
    return Progress(weights, progress.steps + steps, done)


def train(counts: np.ndarray, run_round: Callable[[Progress, AttentionModel, int], Progress | None]) -> AttentionModel:
    """Fit a model on texts in which subwords occur `counts` times; the last subword is the end of a text.

    `run_round` gives the average of what `improve` makes of all texts in one
    round.  Without texts, all that the model knows is an even distribution.
    """
    model = untrained(counts)
    progress = beginning(model)
    for number in range(ROUNDS if counts.any() else 0):
        progress = run_round(progress, model, number) or progress
    return model._replace(weights=progress.weights)


class Scorer:
    """A trained model with the products that depend on a single subword worked out.

    Scores are shifted by their bounds where those are high, which leaves
    probabilities as they are and keeps exponentials finite.
    """

    def __init__(self, model: AttentionModel):
        self.model, w = model, model.weights
        own = w["embed"] @ w["own"] + w["own_bias"]
        self.query, self.key, self.value, self.own = np.split(own, [HEAD, 2 * HEAD, 3 * HEAD], axis=1)
        self.query = self.query * np.float32(1 / np.sqrt(HEAD))
        self.key, self.value, self.own = map(np.ascontiguousarray, (self.key, self.value, self.own))
        longest = np.linalg.norm(self.query, axis=1).max() * np.linalg.norm(self.key, axis=1).max()
        self.bias = _distance_bias(w["distance"], STRIDE) - np.maximum(longest + w["distance"].max() - HIGHEST, 0)
        self.group, self.member = map(self._bounded, (w["group"], w["member"]))
        _keep_freed_memory()

    @staticmethod
    def _bounded(out: np.ndarray) -> np.ndarray:
        weights, bias = out[..., :-1, :], out[..., -1, :]
        most = (np.abs(weights).sum(axis=-2) + bias).max(axis=-1, keepdims=True)
        return _with_bias(weights, bias - np.maximum(most - HIGHEST, 0))

    def _class_logs(self, hidden: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural log of each row's class, as its group's and then its own in the group."""
        by_group = np.argsort(classes.astype(np.int16), kind="stable")
        groups, members = np.divmod(classes[by_group], MEMBERS)
        flat, row = hidden.take(by_group, axis=0), np.arange(len(classes))
        odds = np.empty((len(classes), MEMBERS), np.float32)
        for group, a, b in _group_bounds(groups):
            np.matmul(flat[a:b], self.member[group], out=odds[a:b])
        group_odds = flat @ self.group
        right = group_odds[row, groups] + odds[row, members]
        out = np.empty(len(classes), np.float32)
        out[by_group] = right - np.log(_sums(np.exp(group_odds, out=group_odds)))[:, 0] - np.log(_sums(np.exp(odds, out=odds)))[:, 0]
        return out

    def log_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log of each subword's probability given those before it in its text; no text is empty."""
        model, w = self.model, self.model.weights
        ends = np.cumsum(lengths)
        starts = ends - lengths
        inputs = model.input_of[np.concatenate([ids[-1:], ids[:-1]])]
        inputs[starts] = model.input_of[-1]
        classes = model.class_of[ids]
        windows = -(-lengths // STRIDE)
        text = np.repeat(np.arange(len(lengths)), windows)
        place = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        scored = starts[text] + place * STRIDE
        out = model.log_share[ids]
        for some in range(0, len(text), BATCH):
            pick = slice(some, some + BATCH)
            at = scored[pick, None] + np.arange(-STRIDE, STRIDE)
            inside = (at >= starts[text[pick], None]) & (at < ends[text[pick], None])
            seen = inputs[np.where(inside, at, 0)]
            look = self.query.take(seen[:, STRIDE:], axis=0) @ np.ascontiguousarray(self.key.take(seen, axis=0).transpose(0, 2, 1))
            look += self.bias
            look += np.where(inside, np.float32(0), np.float32(-1e9))[:, None, :]
            np.exp(look, out=look)
            context = (look @ self.value.take(seen, axis=0)) / np.maximum(_sums(look), np.float32(1e-30))
            real = inside[:, STRIDE:]
            hidden = np.ones((np.count_nonzero(real), HIDDEN + 1), np.float32)
            np.tanh(self.own.take(seen[:, STRIDE:][real], axis=0) + context[real] @ w["context"], out=hidden[:, :-1])
            rows = at[:, STRIDE:][real]
            out[rows] += self._class_logs(hidden, classes[rows])
        return out
