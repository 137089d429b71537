"""A word unigram model with add-one smoothing, used as a baseline for other language models."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.additive import count_keys
from millwright.llm.texts import TextBatch

_END_TOKEN = 0


@dataclass(frozen=True)
class UnigramModel:
    """A count-based unigram model for ``additive.score_texts``.

    ``tokens`` is the number of training tokens and ``kinds`` is the vocabulary size. Texts are
    split on ASCII whitespace, with A-Z lowercased and an end token appended. Words are identified
    by 64-bit hashes. All unseen words share one additional vocabulary entry.
    """

    counts: DataFrame
    tokens: int
    kinds: int

    @classmethod
    def fit(cls, docs: DataFrame, text: str = "text") -> UnigramModel:
        """Count the tokens in all rows. A null text contributes only its end token."""
        counts = count_keys(docs, text, cls.keys_of)
        num_tokens, vocab_size = counts.agg(F.sum("count"), F.count("*")).first()
        return cls(counts, num_tokens or 0, vocab_size)

    @staticmethod
    def keys_of(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the token keys for a batch and their per-text offsets."""
        words = texts.lower().split()
        keys = np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_TOKEN)
        return keys, words.bounds + np.arange(len(words.bounds))

    def weigh(self, df: DataFrame) -> DataFrame:
        """Add the ``log10_prob`` of each row's ``key``, and a ``known`` flag for keys seen in training."""
        count = F.coalesce("count", F.lit(0))
        log10_prob = F.log10((count + 1) / (self.tokens + self.kinds + 1))
        joined_df = df.join(self.counts, "key", "left")
        return joined_df.withColumns(
            {"log10_prob": log10_prob, "known": count > 0}
        ).drop("count")
