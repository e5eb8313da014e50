"""A small network that looks at both sides of a masked word and decides whom to believe.

Several predictions of the masked word are at hand, one from each neighbour
and one from the word's own frequency.  From how often the neighbours occur,
the network gives every prediction its share of a mixture.  It never sees the
masked word, so the mixture is a probability distribution over all words.  It is
trained in numpy to make the words that stand there likely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

HIDDEN = 12
#: Positions of a training step, and the steps that a training takes at least.
BATCH, LEAST_STEPS = 4096, 200
RATE = 0.03


def initial(neighbours: int) -> np.ndarray:
    """Parameters of an untrained network, the same everywhere: an even mixture."""
    hidden = np.random.default_rng(1).normal(size=(HIDDEN, 2 * neighbours + 1)) / neighbours**0.5
    return np.concatenate([hidden.ravel(), np.zeros((neighbours + 1) * (HIDDEN + 1))])


def layers(parameters: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
    cut = HIDDEN * (2 * neighbours + 1)
    return parameters[:cut].reshape(HIDDEN, -1), parameters[cut:].reshape(neighbours + 1, -1)


def forward(parameters: np.ndarray, powers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, hidden values and shares for the neighbours' frequencies (as powers of two)."""
    hidden, out = layers(parameters, len(powers))
    inputs = np.concatenate([powers / 8.0, powers == 0, np.ones((1, powers.shape[1]))])
    middle = np.concatenate([np.tanh(hidden @ inputs), np.ones((1, powers.shape[1]))])
    scores = out @ middle
    shares = np.exp(scores - scores.max(axis=0))
    return inputs, middle, shares / shares.sum(axis=0)


def mixed(parameters: np.ndarray, powers: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The probability of each word, from what each prediction gives it."""
    return (forward(parameters, powers)[2] * chances).sum(axis=0)


def slope(parameters: np.ndarray, powers: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How the mean log-probability of the words changes with the parameters."""
    inputs, middle, shares = forward(parameters, powers)
    earned = shares * chances
    up = (earned / earned.sum(axis=0) - shares) / powers.shape[1]
    back = (layers(parameters, len(powers))[1][:, :-1].T @ up) * (1 - middle[:-1] ** 2)
    return np.concatenate([(back @ inputs.T).ravel(), (up @ middle.T).ravel()])


def trained(stretches: Callable[[], Iterable[tuple[np.ndarray, np.ndarray]]], neighbours: int) -> np.ndarray:
    """Train on stretches of ``powers`` and ``chances``; few positions are passed over repeatedly."""
    parameters = initial(neighbours)
    mean, square, step = np.zeros_like(parameters), np.zeros_like(parameters), 0
    while step < LEAST_STEPS:
        for powers, chances in stretches():
            for start in range(0, powers.shape[1], BATCH):
                step += 1
                part = slice(start, start + BATCH)
                up = slope(parameters, powers[:, part], chances[:, part])
                mean, square = 0.9 * mean + 0.1 * up, 0.99 * square + 0.01 * up**2
                parameters = parameters + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        if not step:
            break  # no words
    return parameters
