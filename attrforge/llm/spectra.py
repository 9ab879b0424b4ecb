"""Eigendecompositions of scatter matrices that grow by one vector at a time.

Adding a vector to a scatter matrix is a change of rank one. In the basis of the old
eigenvectors the new eigenvalues are the roots of the secular equation
``1 + sum(z**2 / (poles - root)) = 0``, one between each pair of neighbouring poles. Directions
that the vector doesn't touch, and all but one of those that share an eigenvalue, keep their
eigenvalue and stay out of the equation (deflation).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of the secular equation, and the exact distance of each from every pole.

    ``poles`` ascend strictly and ``weights`` are positive. Each root is found as its distance
    from the closer pole, so that even roots next to a pole keep all their digits. A step solves
    the equation with two poles that fits best at the last guess, or else halves the interval.
    """
    n = len(poles)
    every = np.arange(n)
    above = np.append(poles[1:], poles[-1] + weights.sum())
    half = (above - poles) / 2
    left_half = 1 + (weights / (poles - (poles + half)[:, None])).sum(1) >= 0
    near = np.where(left_half | (every == n - 1), every, every + 1)
    low = np.where(left_half, 0.0, np.where(near == every, half, -half))
    high = np.where(left_half, half, np.where(near == every, 2 * half, 0.0))
    apart, to_above = poles - poles[near][:, None], above - poles[near]
    below = every <= every[:, None]
    at = (low + high) / 2
    settled = np.zeros(n, np.bool_)
    for _ in range(80):
        gaps = apart - at[:, None]
        terms = weights / gaps
        value = 1 + terms.sum(1)
        slopes = terms / gaps
        slope = slopes.sum(1)
        slope_below = (slopes * below).sum(1)
        low, high = np.where(value < 0, at, low), np.where(value > 0, at, high)
        a, b = gaps[every, every], to_above - at
        both, product = (a + b) * value - a * b * slope, a * b * value
        rest = value - a * slope_below - b * (slope - slope_below)
        root = np.sqrt(np.maximum(both * both - 4 * product * rest, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(both <= 0, (both - root) / (2 * rest), 2 * product / (both + root))
        # Steps shrink quadratically, so after one this small nothing is left to gain.
        small = np.abs(step) <= 1e-8 * np.abs(at)
        inside = (at + step > low) & (at + step < high)
        at = np.where(settled | (value == 0), at, np.where(inside | small, at + step, (low + high) / 2))
        settled |= small | (value == 0)
        if settled.all():
            break
    return poles[near] + at, at[:, None] - apart


def add_rank_one(values: np.ndarray, vectors: np.ndarray, update: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) after adding ``update`` times itself."""
    z = update @ vectors
    size = float(z @ z)
    if size == 0:
        return values, vectors
    least = 8 * EPS * max(float(values[-1]), size)
    new_run = np.diff(values) > least
    if not new_run.all():
        vectors = vectors.copy()
        bounds = np.concatenate([[0], np.flatnonzero(new_run) + 1, [len(values)]])
        for first, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            part = z[first:end]
            length = np.sqrt(part @ part)
            if end - first == 1 or length == 0:
                continue
            mirror = part.copy()
            mirror[-1] += np.copysign(length, part[-1])
            vectors[:, first:end] -= np.outer(vectors[:, first:end] @ mirror, mirror * (2 / (mirror @ mirror)))
            z[first:end - 1], z[end - 1] = 0, -np.copysign(length, part[-1])
    live = np.flatnonzero(np.abs(z) * np.sqrt(size) > least)
    if not len(live):
        return values, vectors
    poles = values[live]
    roots, shifts = secular_roots(poles, z[live] ** 2)
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1)
    # The weights for which these roots are exact make the new vectors orthogonal.
    exact = np.copysign(np.sqrt(np.abs((shifts / between).prod(0))), z[live])
    turn = exact / shifts
    turn /= np.sqrt((turn * turn).sum(1))[:, None]
    values, turned = values.copy(), vectors.copy()
    values[live], turned[:, live] = roots, vectors[:, live] @ turn.T
    order = np.argsort(values, kind="stable")
    return values[order], turned[:, order]


@dataclass
class Spectrum:
    """Number, mean and scatter (sum of squares about the mean) of the vectors seen so far."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimension: int) -> Spectrum:
        return cls(0, np.zeros(dimension), np.zeros(dimension), np.eye(dimension))

    def add(self, vector: np.ndarray) -> None:
        """Take in one vector, centred on the mean of those before it."""
        self._shift(vector - self.mean, 1)

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum, one rank at a time."""
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.values, self.vectors = add_rank_one(self.values, self.vectors, np.sqrt(value) * vector)
        if other.count:
            self._shift(other.mean - self.mean, other.count)

    def _shift(self, apart: np.ndarray, count: int) -> None:
        total = self.count + count
        if self.count:
            update = apart * np.sqrt(self.count * count / total)
            self.values, self.vectors = add_rank_one(self.values, self.vectors, update)
        self.mean = self.mean + apart * (count / total)
        self.count = total
