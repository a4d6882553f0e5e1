"""Blockwise Cox partial likelihood, using Efron's method for ties (Cox 1972; Efron 1977).

The likelihood depends on the subjects only through their moments at each time: sums of
`exp(x @ b) * outer(z, z)`, where z is x with a 1 prepended. Each block computes partial sums, Spark
aggregates them by time, and a reverse cumulative sum gives the risk sets.

When there are too many distinct times to collect, blocks are range-partitioned by time. Each emits
its two boundary times, which adjacent blocks may share, and merges its interior times into one row.
A second pass gives each block the moments of all later subjects, so it can sum the terms for its
interior times locally.
"""

from functools import partial
from itertools import combinations_with_replacement, pairwise
from typing import NamedTuple

import numpy as np

from cohortlens.survival.newton import Likelihood
from cohortlens.survival.training import BlockLayout, Profile, TrainingData

# Limit on the number of elements in a moments array for one chunk of a block's times.
_CHUNK_BUDGET = 2_000_000
# Tied events beyond this limit are summed in closed form.
_MAX_DIRECT_TIE_TERMS = 64


class Moments(NamedTuple):
    """Moment sums per distinct time, in ascending time order.

    `event_sums` is the unweighted sum of z over the events, so its first entry is the event count.
    `lumped` flags a row that aggregates all interior times of a block.
    """

    time: np.ndarray
    lumped: np.ndarray
    event_sums: np.ndarray
    of_events: np.ndarray
    of_censored: np.ndarray

    def pack(self) -> np.ndarray:
        return np.column_stack([field.reshape(len(self.time), -1) for field in self])

    @classmethod
    def unpack(cls, rows: np.ndarray, width: int) -> "Moments":
        sums, events, censored = np.split(
            rows[:, 2:], [width, width + width**2], axis=1
        )
        shape = (-1, width, width)
        return cls(
            rows[:, 0], rows[:, 1], sums, events.reshape(shape), censored.reshape(shape)
        )

    def onward(self, tail_moments: np.ndarray) -> np.ndarray:
        """Return each time's risk-set moments, followed by the `tail_moments` of later subjects."""
        exit_moments = np.concatenate(
            [self.of_events + self.of_censored, tail_moments[None]]
        )
        return np.cumsum(exit_moments[::-1], axis=0)[::-1]


def partial_likelihood(
    data: TrainingData, beta: np.ndarray, powers: int = 1
) -> list[Likelihood]:
    """Evaluate the partial likelihood at standardised coefficients `beta`, in one or two passes.

    Entry k of the result weights each event time's terms by `(time - min_time) ** k`. Entry 0 is
    the likelihood itself; entries 1 and 2 are used to test for time-varying effects.
    """
    if data.layout is BlockLayout.ONE_BLOCK:
        zero_moments = np.zeros((len(beta) + 1, len(beta) + 1))
        sums = data.blocks.reduce(
            partial(_block_terms, data.profile, beta, powers, zero_moments)
        )[:, 1:]
    else:
        sums = _terms_across_blocks(data, beta, powers)
    return [Likelihood.unpack(row, len(beta)) for row in sums]


def _terms_across_blocks(
    data: TrainingData, beta: np.ndarray, powers: int
) -> np.ndarray:
    profile, width = data.profile, len(beta) + 1
    first_pass = partial(
        _summarise_block, profile, beta, data.layout is BlockLayout.TIME_RANGES
    )
    moments = Moments.unpack(data.blocks.reduce(first_pass), width)
    merged_indices = np.flatnonzero(moments.lumped)
    with np.errstate(all="ignore"):
        risk_set_moments = moments.onward(np.zeros((width, width)))
        sums = _likelihood_terms(
            moments, risk_set_moments, beta, profile.min_time, powers
        )
        if len(merged_indices):
            tail_lookup = (
                moments.time[merged_indices],
                risk_set_moments[merged_indices + 1],
            )
            sums += data.blocks.reduce(
                partial(_inner_terms, profile, beta, powers, *tail_lookup)
            )[:, 1:]
    return sums


def _summarise_block(
    profile: Profile, beta: np.ndarray, lump: bool, block: np.ndarray
) -> np.ndarray:
    """Compute the block's moments by time (first pass).

    If `lump` is set, the interior times are merged into a single censored row.
    """
    interior = _inner_row_slice(block) if lump else slice(0, 0)
    merged_time = np.nan
    if interior.start < interior.stop:
        merged_time = block[interior.start, 0]
        block = block.copy(order="F")
        block[interior, 2] += block[interior, 1]
        block[interior, :2] = merged_time, 0
    with np.errstate(all="ignore"):
        moments = _compute_moments(profile, beta, block)
    return moments._replace(lumped=moments.time == merged_time).pack()


def _inner_terms(
    profile: Profile,
    beta: np.ndarray,
    powers: int,
    lump_times: np.ndarray,
    beyond_lumps: np.ndarray,
    block: np.ndarray,
) -> np.ndarray:
    """Compute the likelihood terms for the block's interior times (second pass).

    For each merged row in `lump_times`, `beyond_lumps` holds the moments of all later subjects.
    """
    interior_rows = block[_inner_row_slice(block)]
    merged_index = (
        np.searchsorted(lump_times, interior_rows[0, 0]) if len(interior_rows) else 0
    )
    return _block_terms(
        profile, beta, powers, beyond_lumps[merged_index], interior_rows
    )


def _block_terms(
    profile: Profile,
    beta: np.ndarray,
    powers: int,
    beyond: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Compute likelihood terms, keyed by power, for rows whose times occur in no other block."""
    num_covariates = len(beta)
    sums = np.zeros((powers, 1 + num_covariates + num_covariates**2))
    chunk_starts = _time_start_indices(rows[:, 0])[
        :: max(_CHUNK_BUDGET // (num_covariates + 1) ** 2, 1)
    ]
    for stop, start in pairwise([len(rows), *chunk_starts[::-1]]):
        with np.errstate(all="ignore"):
            moments = _compute_moments(profile, beta, rows[start:stop])
            risk_set_moments = moments.onward(beyond)
            sums += _likelihood_terms(
                moments, risk_set_moments, beta, profile.min_time, powers
            )
        beyond = risk_set_moments[0]
    return np.column_stack([np.arange(powers), sums])


def _inner_row_slice(block: np.ndarray) -> slice:
    time = block[:, 0]
    return slice(
        np.searchsorted(time, time[0], "right"), np.searchsorted(time, time[-1], "left")
    )


def _time_start_indices(time: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(time, prepend=-np.inf))


def _compute_moments(profile: Profile, beta: np.ndarray, block: np.ndarray) -> Moments:
    time, events, censored = block[:, :3].T
    design = profile.standardised(block)
    hazard = np.exp(design[:, 1:] @ beta)
    starts = _time_start_indices(time)
    return Moments(
        time=time[starts],
        lumped=np.zeros(len(starts)),
        event_sums=np.add.reduceat(design * events[:, None], starts),
        of_events=_sum_outer_products(design, hazard * events, starts),
        of_censored=_sum_outer_products(design, hazard * censored, starts),
    )


def _sum_outer_products(
    design: np.ndarray, weights: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Sum `weight * outer(z, z)` over each run of rows.

    Loops over the runs if they are long, and over the matrix entries otherwise.
    """
    num_rows, width = design.shape
    weighted = design * weights[:, None]
    if num_rows >= 32 * len(starts):
        return np.stack(
            [weighted[a:b].T @ design[a:b] for a, b in pairwise([*starts, num_rows])]
        )
    sums = np.empty((len(starts), width, width))
    for i, j in combinations_with_replacement(range(width), 2):
        sums[:, i, j] = sums[:, j, i] = np.add.reduceat(
            weighted[:, i] * design[:, j], starts
        )
    return sums


def _likelihood_terms(
    moments: Moments, onward: np.ndarray, beta: np.ndarray, origin: float, powers: int
) -> np.ndarray:
    """Sum the log-likelihood, gradient and information over event times, one flat row per power.

    For d tied events, Efron's method uses risk sets made of all survivors plus j average events,
    for j from 1 to d. In units of the mean event weight, each set has weight `survivors + j`, and
    its normalised moments are those of the events plus `excess / (survivors + j)`.
    """
    has_events = moments.event_sums[:, 0] > 0
    ties = moments.event_sums[has_events, 0]
    observed = moments.event_sums[has_events, 1:]
    event_weight = moments.of_events[has_events, :1, :1]
    event_moments = moments.of_events[has_events] / event_weight
    mean_event_weight = event_weight / ties[:, None, None]
    survivor_moments = (
        onward[1:][has_events] + moments.of_censored[has_events]
    ) / mean_event_weight
    excess = survivor_moments - survivor_moments[:, :1, :1] * event_moments
    log_sum, inverse_sum, inverse_square_sum = tie_sums(survivor_moments[:, 0, 0], ties)

    mean = event_moments[:, 1:, :1]
    shift = excess[:, 1:, :1]
    log_likelihood = (
        observed @ beta - ties * np.log(mean_event_weight[:, 0, 0]) - log_sum
    )
    gradient = (
        observed - ties[:, None] * mean[..., 0] - inverse_sum[:, None] * shift[..., 0]
    )
    cross_term = mean * shift.swapaxes(1, 2)
    information = (
        ties[:, None, None] * (event_moments[:, 1:, 1:] - mean * mean.swapaxes(1, 2))
        + inverse_sum[:, None, None]
        * (excess[:, 1:, 1:] - cross_term - cross_term.swapaxes(1, 2))
        - inverse_square_sum[:, None, None] * shift * shift.swapaxes(1, 2)
    )
    weights = np.vander(moments.time[has_events] - origin, powers, increasing=True)
    return weights.T @ np.column_stack(
        [log_likelihood, gradient, information.reshape(-1, len(beta) ** 2)]
    )


def tie_sums(offset: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """Return the sums of ln x, 1/x and 1/x**2 over x = offset + j, for j from 1 to `ties`.

    The leading terms are summed directly and the rest use the Euler-Maclaurin formula, whose error
    is by then below rounding error. This bounds the cost per time, even with a billion tied events.
    """
    direct_counts = np.minimum(ties, _MAX_DIRECT_TIE_TERMS).astype(int)
    time_indices = np.repeat(np.arange(len(ties)), direct_counts)
    x = offset[time_indices] + (
        np.arange(1, len(time_indices) + 1)
        - (np.cumsum(direct_counts) - direct_counts)[time_indices]
    )
    terms = (np.log(x), 1 / x, 1 / x**2)
    sums = np.array(
        [np.bincount(time_indices, term, len(ties)) for term in terms], dtype=float
    )

    has_tail = ties > _MAX_DIRECT_TIE_TERMS
    tail_counts = ties[has_tail] - _MAX_DIRECT_TIE_TERMS
    low = offset[has_tail] + _MAX_DIRECT_TIE_TERMS + 0.5
    high = low + tail_counts
    log_ratio = np.log1p(tail_counts / low)

    def inverse_power_diff(power: int) -> np.ndarray:
        return high**-power - low**-power

    sums[:, has_tail] += [
        tail_counts * (np.log(high) - 1)
        + low * log_ratio
        - inverse_power_diff(1) / 24
        + 7 * inverse_power_diff(3) / 2880,
        log_ratio + inverse_power_diff(2) / 24 - 7 * inverse_power_diff(4) / 960,
        tail_counts / (low * high)
        + inverse_power_diff(3) / 12
        - 7 * inverse_power_diff(5) / 240,
    ]
    return sums
