"""Tests for cross-parsing language identification, using substring search and held-out accuracy."""

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millwright.llm import language, queries
from millwright.llm.language import LanguageModel
from millwright.llm.texts import TextBatch
from tests.llm.corpus import make_df, random_text, read_rows, collect_tuples

LABELLED_SCHEMA = pa.schema({"lang": pa.string(), "text": pa.string()})


def greedy_phrases(passages, text):
    phrase_count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and any(
            text[start : end + 1] in passage for passage in passages
        ):
            end += 1
        phrase_count, start = phrase_count + 1, end
    return phrase_count


@settings(deadline=None, max_examples=150)
@example(["aaaaaaa"], ["a" * 3_000, "", "ab" * 900], 1)
@given(
    st.lists(st.text("abc", min_size=1, max_size=40), min_size=1, max_size=3),
    st.lists(st.text("abcd", max_size=30), min_size=1, max_size=4),
    st.integers(1, 60),
)
def test_phrase_counts_match_greedy_parse(passages, texts, repetitions):
    texts = [text * repetitions for text in texts]
    sample = pa.table(
        {"lang": ["x"] * len(passages), "passage": passages, "turn": passages}
    )
    phrase_counts, _ = language._count_phrases(
        language._fit_language_automaton(999, sample), TextBatch.of(pa.array(texts))
    )
    assert phrase_counts[0].tolist() == [
        greedy_phrases(passages, text) for text in texts
    ]


def test_held_out_accuracy(spark, medium_folder):
    labels = dict(read_rows(medium_folder, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, medium_folder).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(is_correct) > 200 and sum(is_correct) / len(is_correct) > 0.97


def test_identify_handles_edge_cases_ties_and_long_texts(spark):
    north_text = random_text(1, 400, "abcde")
    south_text = random_text(2, 400, "vwxyé")
    labelled = [("north", north_text)] * 50 + [
        ("south", south_text),
        ("twin", south_text),
        (None, north_text),
    ]
    model = LanguageModel.fit(
        make_df(spark, [*labelled, ("mute", None), ("mute", "123")], LABELLED_SCHEMA)
    )
    assert model.automata["lang"].to_pylist() == ["north", "south", "twin"]
    texts = [
        None,
        "",
        "12 ?! €",
        random_text(3, 9, "ABCDE"),
        random_text(4, 9, "vwxyé"),
    ]
    texts.append(random_text(5, 30_000, "vwxyé") + random_text(6, 90_000, "abcde"))
    docs = make_df(spark, [*enumerate(texts), (None, north_text), (3, texts[3])])
    predictions = model.identify(
        docs.withColumns({"score": F.lit("old"), "_fields": F.lit(1)})
    )
    assert [lang for _, lang in collect_tuples(predictions, "doc_id", "lang_pred")] == [
        *("und", "und", "und", "north", "north", "south", "north", "north")
    ]
    assert (
        collect_tuples(
            predictions.where("lang_pred = 'und'").distinct(), "score", "_fields"
        )
        == [(0, 1)] * 3
    )


def test_training_sample_is_bounded_and_deterministic(spark):
    labelled = make_df(
        spark,
        [("a", random_text(i, 300)) for i in range(60)] + [("b", "word")],
        LABELLED_SCHEMA,
    )
    model = LanguageModel.fit(labelled, sample_bytes=4_096)
    assert model.automata["sample_bytes"].to_pylist() == [4_096, 5]
    assert (
        LanguageModel.fit(labelled.coalesce(1), sample_bytes=4_096).automata
        == model.automata
    )
    with pytest.raises(ValueError, match="languages"):
        LanguageModel.fit(labelled, sample_bytes=2**24)


def test_model_save_load_round_trip(spark, tmp_path):
    model = LanguageModel.fit(
        make_df(
            spark, [(lang, random_text(lang, 50)) for lang in "cab"], LABELLED_SCHEMA
        )
    )
    model.save(spark, f"{tmp_path}/model")
    loaded = LanguageModel.load(spark, f"{tmp_path}/model")
    assert loaded.automata.to_pylist() == model.automata.to_pylist()


def test_empty_tables(spark):
    model = LanguageModel.fit(make_df(spark, [], LABELLED_SCHEMA))
    assert collect_tuples(
        model.identify(make_df(spark, [(1, "word")])), "score", "lang_pred"
    ) == [(0, "und")]
    assert model.identify(make_df(spark, [])).collect() == []
