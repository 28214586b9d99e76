"""Exact inner products of vectors turned into whole numbers, and the best of them."""

from __future__ import annotations

import numpy as np
import pandas as pd

LEAST_SCORE, MOST_SCORE = -(1 << 63), (1 << 63) - 1


def whole(vectors: pd.Series, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, a row for each vector. Components are held within 1e300."""
    return np.floor(np.clip(np.stack(vectors.to_numpy()).astype(np.float64), -1e300, 1e300) * scale)


def exact_scores(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products in integers of any size; those beyond 64 bits are held at the ends of that range."""
    digits = [np.array([[int(x) for x in row] for row in table], dtype=object) for table in (rows, others)]
    return np.clip(digits[0] @ digits[1].T, LEAST_SCORE, MOST_SCORE).astype(np.int64)


def whole_scores(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, a row for each of `rows`."""
    # Products of components up to this size add up exactly in double precision; larger ones are rare.
    safe = (2.0**53 / rows.shape[1]) ** 0.5
    large, other_large = (np.abs(table).max(axis=1) > safe for table in (rows, others))
    scores = np.empty((len(rows), len(others)), np.int64)
    scores[np.ix_(~large, ~other_large)] = rows[~large] @ others[~other_large].T
    if large.any():
        scores[large] = exact_scores(rows[large], others)
    if other_large.any():
        scores[:, other_large] = exact_scores(rows, others[other_large])
    return scores


def first_places(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` highest scores in descending order, ties going to smaller ids."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
    return places[np.lexsort((ids[places], ~scores[places]))[:count]]
