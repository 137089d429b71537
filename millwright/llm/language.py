"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's sample text. The better
the language fits, the longer the phrases: their count times the log of the sample's length
estimates the text's cross-entropy. A suffix automaton of the sample finds them in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from millwright.llm.columns import (
    list_array,
    map_arrow_groups,
    apply_text_udf,
    struct_array,
    expand_struct,
)
from millwright.llm.texts import TextBatch

UNDETERMINED = "und"

_PASSAGE_BYTES = 128
_MAX_SAMPLE_BYTES = 16 * 2**20
_BATCH_BYTES = 2**23
_LANE_BYTES, _RUN_UP_BYTES = 512, 64
_SEPARATOR, _SPACE = 0, ord(" ")
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, stored as rows of ``automata`` sorted by language.

    A row has ``lang``, ``sample_bytes`` and the edges as lists ``sources``, ``codes``, ``targets``.
    """

    automata: pa.Table

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        lang: str = "lang",
        text: str = "text",
        sample_bytes: int = 2**16,
    ) -> LanguageModel:
        """Fit each language on at most ``sample_bytes`` of distinct passages from its texts.

        Passages are hash-sampled across the texts, so the fit is deterministic and duplicates count
        once. Rows with a null language or no letters are ignored. An automaton takes up to 36 bytes
        per sampled byte. Raises ``ValueError`` if the combined sample budget exceeds 16 MiB.
        """
        df = labelled_docs.select(
            F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")
        )
        df = df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        sizes = df.select(
            "lang", F.xxhash64("text"), F.octet_length("text").alias("size")
        )
        max_languages = _MAX_SAMPLE_BYTES // sample_bytes
        totals = (
            sizes.distinct()
            .groupBy("lang")
            .sum("size")
            .limit(max_languages + 1)
            .collect()
        )
        if len(totals) > max_languages:
            raise ValueError(
                f"there are over {max_languages} languages; lower sample_bytes"
            )

        # Sample about twice as many passages as needed, which bounds each language's group size.
        rates = {name: 2 * sample_bytes / total for name, total in totals}
        sampled = apply_text_udf(
            partial(_sample_passages, rates),
            "array<binary>",
            "text",
            "lang",
            F.xxhash64("text"),
        )
        passages = df.select("lang", F.explode(sampled).alias("passage")).distinct()
        passages = passages.withColumn("turn", F.xxhash64("passage"))
        schema = """lang string, sample_bytes bigint,
            sources array<int>, codes array<int>, targets array<int>"""
        automata = map_arrow_groups(
            passages, ["lang"], partial(_fit_language_automaton, sample_bytes), schema
        )
        return cls(automata.toArrow().sort_by("lang"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load the model that ``save`` wrote to ``path``."""
        return cls(spark.read.parquet(path).toArrow().sort_by("lang"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the automata to a new directory as a Parquet table."""
        spark.createDataFrame(self.automata).write.parquet(path)

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Label each text with the language that gives the lowest normalized phrase count.

        The new columns are ``lang_pred``, ``n_phrases`` and ``bits_per_byte`` under that language,
        and ``score``, from 0 to 1: its probability in a softmax over the languages' code lengths.

        ASCII case, digits and punctuation are ignored. Ties are broken by language name. Null
        texts, texts with no letters, and all texts under an empty model get ``und``, a score of 0
        and null metrics. Rows are parsed independently, without a shuffle.
        """
        broadcast_automata = docs.sparkSession.sparkContext.broadcast(self.automata)
        schema = (
            "lang_pred string, score double, n_phrases bigint, bits_per_byte double"
        )
        has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
        predict = partial(_predict_batch, broadcast_automata)
        prediction = apply_text_udf(
            predict, schema, text, has_letter, batch_bytes=_BATCH_BYTES
        )
        return expand_struct(docs, prediction)


def _sample_passages(
    rates: dict[str, float], texts: TextBatch, langs: pa.Array, seeds: pa.Array
) -> pa.Array:
    """Sample passages from each text at its language's sampling rate."""
    counts = -(-np.diff(texts.bounds) // _PASSAGE_BYTES)
    text_ids = offsets_to_segment_ids(lengths_to_offsets(counts))
    positions = concat_ranges(0, counts)
    draws = (
        mix64(
            seeds.to_numpy().view(np.uint64)[text_ids]
            + positions.view(np.uint64) * GOLDEN_GAMMA
        )
        / 2**64
    )
    is_sampled = (
        draws <= np.array([rates[name] for name in langs.to_pylist()])[text_ids]
    )
    starts = (texts.bounds[text_ids] + positions * _PASSAGE_BYTES)[is_sampled]
    ends = np.minimum(starts + _PASSAGE_BYTES, texts.bounds[text_ids[is_sampled] + 1])
    passages = pa.array(
        [texts.data[start:end] for start, end in zip(starts, ends)], pa.binary()
    )
    return list_array(
        passages,
        lengths_to_offsets(segment_sums(is_sampled, lengths_to_offsets(counts))),
    )


def _normalize_texts(texts: TextBatch) -> np.ndarray:
    """Lowercase A-Z, collapse ASCII non-letters to one space, and add a separator to each text."""
    codes = np.frombuffer(texts.data.translate(_NORMALIZATION_TABLE), np.uint8)
    codes = np.insert(codes, texts.bounds[1:], _SEPARATOR)
    is_space = codes == _SPACE
    return codes[~(is_space & np.roll(is_space, 1))]


def _fit_language_automaton(sample_bytes: int, passages: pa.Table) -> pa.Table:
    """Build one language's suffix automaton. Phrases never cross passage boundaries."""
    sample = _normalize_texts(TextBatch.of(passages.sort_by("turn")["passage"]))[
        :sample_bytes
    ]
    edges = [
        (source, code, target)
        for source, transitions in enumerate(build_suffix_automaton(sample.tobytes()))
        for code, target in transitions.items()
        if code != _SEPARATOR
    ]
    columns = zip(
        ["sources", "codes", "targets"], np.array(edges, np.int32).reshape(-1, 3).T
    )
    edge_arrays = {
        name: list_array(values, [0, len(values)]) for name, values in columns
    }
    return pa.table(
        {"lang": passages["lang"][:1], "sample_bytes": [len(sample)], **edge_arrays}
    )


def build_suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """Return transitions by state. Paths from state 0 spell exactly the substrings of ``data``."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0

    def add_state(edges: dict[int, int], suffix_link: int, depth: int) -> int:
        transitions.append(edges)
        suffix_links.append(suffix_link)
        depths.append(depth)
        return len(transitions) - 1

    for code in data:
        state = last
        last = add_state({}, 0, depths[last] + 1)
        while state >= 0 and code not in transitions[state]:
            transitions[state][code] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][code]
        if depths[target] > depths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], depths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][code] == target:
                transitions[state][code] = clone
                state = suffix_links[state]
    return transitions


class _PhraseParser:
    """An automaton as a dense transition table in which a failed match starts the next phrase.

    A state is the offset of its row. The first rows, one per symbol, are the states right after a
    phrase has started with that symbol. Out-of-vocabulary bytes map to symbol 0, which always forms
    a single-byte phrase.
    """

    def __init__(
        self, sources: np.ndarray, codes: np.ndarray, targets: np.ndarray
    ) -> None:
        root_edges = np.flatnonzero(sources == 0)
        symbols = np.zeros(256, np.uint8)
        width = len(root_edges) + 1
        symbols[codes[root_edges]] = np.arange(1, width)
        n_states = width + np.maximum(sources, targets).max(initial=0) + 1
        table = np.tile(np.arange(width, dtype=np.int32) * width, (n_states, 1))
        table[width + sources, symbols[codes]] = (width + targets) * width
        table[1:width] = table[width + targets[root_edges]]
        self._table = table.ravel()
        self._symbols = symbols.tobytes()
        self._just_started = width**2

    def phrase_starts(self, lanes: np.ndarray) -> np.ndarray:
        """Return a mask of phrase starts for a text laid out in the columns of ``lanes``.

        Lanes are parsed in parallel, each from a state predicted by a warm-up over the end of the
        previous lane. Mispredicted lanes are parsed again, so the result is exact.
        """
        symbols = np.frombuffer(lanes.tobytes().translate(self._symbols), np.uint8)
        symbols = symbols.reshape(lanes.shape)
        predicted_states = np.zeros(lanes.shape[1], np.int32)
        for row in symbols[-_RUN_UP_BYTES:]:
            predicted_states[1:] = self._table.take(predicted_states[1:] + row[:-1])
        states = predicted_states
        starts = np.empty(lanes.shape, bool)
        for row, flags in zip(symbols, starts):
            states = self._table.take(states + row)
            np.less(states, self._just_started, out=flags)

        table, state = memoryview(self._table), 0
        for lane, (predicted_state, end_state) in enumerate(
            zip(predicted_states.tolist(), states.tolist())
        ):
            if state == predicted_state:
                state = end_state
            else:
                visited = [
                    state := table[state + symbol]
                    for symbol in symbols[:, lane].tolist()
                ]
                starts[:, lane] = np.array(visited) < self._just_started
        return starts.T.ravel()


def _count_phrases(
    automata: pa.Table, texts: TextBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return phrase counts by language and text, and the length of each normalized text."""
    codes = _normalize_texts(texts)
    offsets = np.append(0, np.flatnonzero(codes == _SEPARATOR) + 1)
    lanes = (
        np.pad(codes, (0, -len(codes) % _LANE_BYTES)).reshape(-1, _LANE_BYTES).T.copy()
    )
    phrase_counts = np.empty((len(automata), len(texts)), np.int64)
    for row, edges in enumerate(
        zip(automata["sources"], automata["codes"], automata["targets"])
    ):
        starts = _PhraseParser(
            *(column.values.to_numpy() for column in edges)
        ).phrase_starts(lanes)
        phrase_counts[row] = segment_sums(starts[: len(codes)], offsets) - 1
    return phrase_counts, np.diff(offsets) - 1


def _predict_batch(
    shipped: Broadcast, texts: TextBatch, has_letter: pa.Array
) -> pa.Array:
    automata = shipped.value
    rows = np.arange(len(texts))
    if not len(automata):
        return struct_array(
            lang_pred=pa.repeat(UNDETERMINED, len(rows)),
            score=np.zeros(len(rows)),
            n_phrases=pa.nulls(len(rows), pa.int64()),
            bits_per_byte=pa.nulls(len(rows), pa.float64()),
        )
    phrase_counts, lengths = _count_phrases(automata, texts)
    bits = phrase_counts * np.log2(automata["sample_bytes"].to_numpy() + 256)[:, None]
    best = bits.argmin(axis=0)
    lengths = np.maximum(lengths, 1)
    # Estimation error grows with sqrt(length), so use that as the softmax temperature.
    score = 1 / np.exp2((bits[best, rows] - bits) / np.sqrt(lengths)).sum(axis=0)
    is_undetermined = ~has_letter.to_numpy(zero_copy_only=False)
    labels = (
        automata["lang"].combine_chunks().take(pa.array(best, mask=is_undetermined))
    )
    return struct_array(
        lang_pred=labels.fill_null(UNDETERMINED),
        score=np.where(is_undetermined, 0.0, score),
        n_phrases=pa.array(phrase_counts[best, rows], mask=is_undetermined),
        bits_per_byte=pa.array(bits[best, rows] / lengths, mask=is_undetermined),
    )
