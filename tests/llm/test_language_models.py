"""Tests for the PPM and unigram models against a dictionary-based reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from millwright.llm import queries
from millwright.llm.additive import score_texts
from millwright.llm.ppm import PpmModel
from millwright.llm.unigram import UnigramModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    sort_rows,
    random_text,
    read_rows,
    collect_tuples,
)


class BruteForce:
    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        self.words = Counter(token for text in texts for token in self.tokens(text))
        for (context, symbol), count in sum(map(self.events, texts), Counter()).items():
            for start in range(order + 1):
                self.trie[context[start:]][symbol] += count

    @staticmethod
    def tokens(text):
        return [*(text or "").encode().lower().split(), "end"]

    def events(self, text):
        symbols = ("start",) * self.order + (*(text or "").encode().lower(), "end")
        return Counter(
            (symbols[i - self.order : i], symbols[i])
            for i in range(self.order, len(symbols))
        )

    def probability(self, context, symbol):
        prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                s: n for s, n in self.trie[context[start:]].items() if s not in excluded
            }
            if counts:
                prob *= counts.get(symbol, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
            if symbol in counts:
                return prob
            excluded |= set(counts)
        return prob / (257 - len(excluded))

    def ppm(self, text):
        return sum(
            n * math.log10(self.probability(*event))
            for event, n in self.events(text).items()
        )

    def unigram(self, text):
        counts = [self.words[t] for t in self.tokens(text)]
        smoothed_total = self.words.total() + len(self.words) + 1
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((c + 1) / smoothed_total) for c in counts),
        )


def test_query_matches_brute_force_on_sample_data(spark, small_folder):
    rows = sort_rows(read_rows(small_folder, "documents", "doc_id", "text"))
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    reference = BruteForce([text for i, text in rows if not held_out[i]], 4)
    columns = "doc_id held_out n_tokens n_known base_score train_tokens score".split()
    actual = collect_tuples(queries.text_probabilities(spark, small_folder), *columns)
    for (i, text), row in zip(rows, actual, strict=True):
        expected = (
            i,
            held_out[i],
            *reference.unigram(text),
            reference.words.total(),
            reference.ppm(text),
        )
        assert row == pytest.approx(expected, rel=1e-10)
    for context in (tuple(b" the"), tuple(b"zq a")):
        assert sum(
            reference.probability(context, s) for s in [*range(256), "end"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, max_broadcast", [(1, 0), (5, 40)])
def test_edge_cases_match_brute_force_regardless_of_broadcast_limit(
    spark, order, max_broadcast
):
    train_texts = [
        *EDGE_CASE_TEXTS,
        "The cat",
        "the CAT",
        *(random_text(i, 40, "abcé") for i in range(20)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "The cat sat",
        "ÉQ 🚀",
        random_text("long", 50_000, "abcdé"),
    ]
    rows = [*enumerate(texts), (None, "cat"), (1, "cat"), (1, "cat")]
    train_df = make_df(spark, enumerate(train_texts))
    models = {
        "words": UnigramModel.fit(train_df),
        "bytes": PpmModel.fit(train_df, order=order),
    }
    docs = make_df(spark, rows).withColumns(
        dict.fromkeys(["_row", "_rest", "key", "words"], F.col("text"))
    )
    scored_df = score_texts(docs, models, max_broadcast=max_broadcast)
    reference = BruteForce(train_texts, order)
    assert collect_tuples(scored_df, "doc_id", "_row") == sort_rows(rows)
    for row in scored_df.collect():
        assert tuple(row.words) == pytest.approx(reference.unigram(row.key), rel=1e-10)
        assert row.bytes.log10_prob == pytest.approx(reference.ppm(row.key), rel=1e-10)


def test_empty_tables(spark):
    empty_df = make_df(spark, [])
    models = {"words": UnigramModel.fit(empty_df), "bytes": PpmModel.fit(empty_df)}
    row = score_texts(make_df(spark, [(1, "ab")]), models).first()
    assert (*row.words, *row.bytes) == pytest.approx(
        (2, 0, 0, 3, 0, -3 * math.log10(257))
    )
    assert score_texts(empty_df, models).collect() == []
