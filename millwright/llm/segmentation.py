"""Sample distinct SentencePiece segmentations of texts, and decode token ids.

Adding Gumbel noise to the log probability of every segmentation and keeping the top ``k`` samples
``k`` of them without replacement (Kool, van Hoof and Welling, "Stochastic beams and where to find
them", 2019). There are exponentially many, so the noise is sampled top-down: a set of
segmentations gets the perturbed score of its best member, which is an exact A* priority, and only
the highest-scoring set is ever split (Maddison, Tarlow and Minka, "A* sampling", 2014).
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.arrays import lengths_to_offsets
from millwright.llm.columns import list_array, apply_text_udf, struct_array
from millwright.llm.pieces import Lattice, Vocabulary
from millwright.llm.texts import TextBatch

_SAMPLES_SCHEMA = """array<struct<ids: array<int>, log_prob: double, perturbed: double,
    log_inclusion: double, round_trip: boolean>>"""
# Larger batches get more reuse out of each word's sublattice.
_BATCH_BYTES = 2**20


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    text: str = "text",
    output: str = "segmentations",
) -> DataFrame:
    """Add an ``output`` column with up to ``samples`` distinct segmentations of each full text.

    A segmentation's probability is proportional to the product of its pieces' weights to the power
    ``alpha``; 0 gives a uniform distribution. Results are in sampling order, and each contains:

    - ``ids`` and ``round_trip``: the token ids, and whether they decode to the original text;
    - ``log_prob`` and ``perturbed``: the natural log probability without and with Gumbel noise;
    - ``log_inclusion``: the log inclusion probability, given the best unsampled score. Weighting by
      ``exp(log_prob - log_inclusion)`` gives unbiased estimates of sums over all segmentations.

    The noise depends only on ``seed`` and the ``key`` columns, so results are deterministic across
    task retries, repartitioning and duplicate rows; null is a valid key. A text with fewer than
    ``samples`` segmentations gets all of them, each with inclusion probability 1. A null or empty
    text has one segmentation with no ids. No shuffle is required.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be at least 1, and alpha must not be negative")
    sample_fn = partial(
        _sample_batch, _broadcast_vocabulary(docs, vocabulary), samples, alpha
    )
    seeds = F.xxhash64(F.lit(seed), *key)
    return docs.withColumn(
        output,
        apply_text_udf(
            sample_fn, _SAMPLES_SCHEMA, text, seeds, batch_bytes=_BATCH_BYTES
        ),
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "ids", output: str = "text"
) -> DataFrame:
    """Decode each list of token ids into the ``output`` column; a null list decodes to null.

    Control ids and null elements are skipped, invalid UTF-8 bytes become U+FFFD, and an
    out-of-vocabulary id fails the job.
    """
    vocabulary_broadcast = _broadcast_vocabulary(df, vocabulary)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        texts = [
            data.decode(errors="replace")
            for data in Vocabulary(**vocabulary_broadcast.value).spell(id_lists)
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    return df.withColumn(output, F.arrow_udf(decode_batch, "string")(ids))


def _broadcast_vocabulary(df: DataFrame, vocabulary: Vocabulary) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(vars(vocabulary))


@dataclass(frozen=True, slots=True)
class _PathDeviations:
    """The segmentations that first deviate from a sampled path at an edge index in ``[low, high)``.

    ``costs[i]`` is the negative log probability of the path's first ``i`` edges.
    """

    path: np.ndarray
    costs: np.ndarray
    low: int
    high: int

    @property
    def share(self) -> float:
        """The probability mass of this set, conditional on the path's first ``low`` edges."""
        return -math.expm1(self.costs[self.low] - self.costs[self.high])


class _BestFirstSearch:
    """Best-first search over a priority queue of disjoint sets of a text's unsampled segmentations.

    Each set is either a ``_PathDeviations`` or a prefix (edge array) representing all its
    continuations.
    """

    def __init__(self, lattice: Lattice, seed: int) -> None:
        self.lattice = lattice
        self.random = random.Random(seed)
        self._entries = count()
        self.agenda: list[tuple[float, int, _PathDeviations | np.ndarray]] = []
        self.found: list[tuple[np.ndarray, float, float]] = []
        self._queue(np.empty(0, np.int64), 0.0, math.inf)

    def best_prefix(self) -> tuple[np.ndarray, float]:
        """Pop the prefix with the highest-scoring continuation and return it with that score."""
        neg_score, _, best = heapq.heappop(self.agenda)
        return (
            self._divide(best, -neg_score)
            if isinstance(best, _PathDeviations)
            else best
        ), -neg_score

    def accept(self, prefix: np.ndarray, score: float, suffix: np.ndarray) -> None:
        """Record the sampled ``suffix`` as the best continuation of ``prefix``; enqueue the others."""
        path = np.concatenate([prefix, suffix])
        costs = np.zeros(len(path) + 1)
        np.cumsum(-self.lattice.log_probs[path], out=costs[1:])
        self.found.append((self.lattice.ids[path], 0.0 - costs[-1], score))
        self._queue_detours(_PathDeviations(path, costs, len(prefix), len(path)), score)

    def log_inclusion(self, log_prob: float) -> float:
        """Return the log probability that the perturbed ``log_prob`` exceeds the best queued score."""
        gap = log_prob + self.agenda[0][0] if self.agenda else math.inf
        return gap if gap < -40 else math.log(-math.expm1(-math.exp(min(gap, 40))))

    def _divide(self, deviations: _PathDeviations, score: float) -> np.ndarray:
        """Sample and return the best deviation's prefix; enqueue the rest with lower scores."""
        path, costs = deviations.path, deviations.costs
        cost = costs[deviations.low] - math.log1p(
            -self.random.random() * deviations.share
        )
        branch_index = (
            costs.searchsorted(
                min(cost, math.nextafter(costs[deviations.high], 0)), "right"
            )
            - 1
        )
        self._queue_detours(
            _PathDeviations(path, costs, deviations.low, branch_index), score
        )
        self._queue_detours(
            _PathDeviations(path, costs, branch_index + 1, deviations.high), score
        )
        log_probs = self.lattice.log_probs
        *other_edges, best_edge = sorted(
            self.lattice.alternatives(path[branch_index]),
            key=lambda edge: log_probs[edge] + self._gumbel(),
        )
        for edge in other_edges:
            self._queue(
                np.append(path[:branch_index], edge),
                log_probs[edge] - costs[branch_index],
                score,
            )
        return np.append(path[:branch_index], best_edge)

    def _queue_detours(self, deviations: _PathDeviations, upper_bound: float) -> None:
        if (mass := deviations.share) > 0:
            self._queue(
                deviations,
                math.log(mass) - deviations.costs[deviations.low],
                upper_bound,
            )

    def _queue(
        self,
        candidates: _PathDeviations | np.ndarray,
        log_mass: float,
        upper_bound: float,
    ) -> None:
        """Enqueue a set of segmentations with a Gumbel score truncated at ``upper_bound``."""
        raw_score = float(log_mass) + self._gumbel()
        score = min(raw_score, upper_bound) - math.log1p(
            math.exp(-abs(raw_score - upper_bound))
        )
        heapq.heappush(self.agenda, (-score, next(self._entries), candidates))

    def _gumbel(self) -> float:
        return -math.log(-math.log((self.random.getrandbits(52) + 0.5) / 2**52))


def _sample_batch(
    shipped: Broadcast, samples: int, alpha: float, texts: TextBatch, seeds: pa.Array
) -> pa.Array:
    """Run a batch's searches in lockstep so that their paths are sampled together."""
    vocabulary = Vocabulary(**shipped.value)
    lattice = Lattice(vocabulary, texts, alpha)
    searches = [_BestFirstSearch(lattice, seed % 2**64) for seed in seeds.to_pylist()]
    for _ in range(samples):
        best_prefixes = {
            row: search.best_prefix()
            for row, search in enumerate(searches)
            if search.agenda
        }
        offsets = np.diff(lattice.bounds)
        offsets[list(best_prefixes)] = [
            lattice.lengths[prefix].sum() for prefix, _ in best_prefixes.values()
        ]
        noise = np.array(
            [search.random.getrandbits(64) for search in searches], np.uint64
        )
        suffixes = lattice.sample(offsets, noise)
        for row, (prefix, score) in best_prefixes.items():
            searches[row].accept(prefix, score, suffixes[row])

    sampled = [
        (row, *sample) for row, search in enumerate(searches) for sample in search.found
    ]
    rows, paths, log_probs, scores = zip(*sampled)
    ids = list_array(
        np.concatenate(paths), lengths_to_offsets([len(path) for path in paths])
    )
    segmentations = struct_array(
        ids=ids,
        log_prob=np.array(log_probs),
        perturbed=np.array(scores),
        log_inclusion=np.array(
            [searches[r].log_inclusion(p) for r, p in zip(rows, log_probs)]
        ),
        round_trip=np.array(
            [texts[r] == decoded for r, decoded in zip(rows, vocabulary.spell(ids))]
        ),
    )
    return list_array(
        segmentations, lengths_to_offsets([len(search.found) for search in searches])
    )
