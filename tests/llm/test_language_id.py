import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shrinkfit.llm import language_id, queries
from shrinkfit.llm.language_id import LanguageProfiles, ProfileShape, document_profiles
from shrinkfit.llm.texts import TextArray
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    generate_text,
    read_table_rows,
    create_texts_df,
)
from tests.support import assert_rows, create_df

SCHEMA = "text STRING, lang STRING"
SHAPE = ProfileShape(per_document=40, per_language=100)
EXAMPLES = [(generate_text(n, 200, lang), lang) for lang in SYLLABLES for n in range(4)]


def reference_profile(text, size):
    def hash_ngram(gram):
        value = 0
        for character in gram:
            value = (
                (value ^ value >> 32 ^ ord(character))
                * int(language_id.GOLDEN_RATIO_64)
                % 2**64
            )
        return value >> 16

    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    grams = (
        word[i : i + n]
        for word in words
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    )
    counts = Counter(hash_ngram(gram) for gram in grams if gram != " ")
    return sorted(counts, key=lambda gram: (-counts[gram], gram))[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_examples = [
        (generate_text(9, 999, "cc"), None),
        (None, "aa"),
        ("123 ...", "dd"),
    ]
    return LanguageProfiles.train(
        create_df(spark, EXAMPLES + invalid_examples, SCHEMA), SHAPE
    )


def test_profile_ranks_within_word_ngrams():
    texts = [
        "",
        "A",
        "It's  2 o'clock, ÉCOLE école!",
        "12",
        generate_text(0, 300, "bb"),
        "漢字 漢",
    ]
    grams, offsets = document_profiles(TextArray.of(pa.array(texts)), SHAPE)
    assert [part.tolist() for part in np.split(grams, offsets[1:-1])] == [
        reference_profile(text, 40) for text in texts
    ]


def test_chunked_profile_of_long_text_matches_reference(monkeypatch):
    monkeypatch.setattr(language_id, "_PIECE_WORDS", 7)
    text = generate_text(0, 500, "cc")
    assert document_profiles(TextArray.of(pa.array([text])), SHAPE)[
        0
    ].tolist() == reference_profile(text, 40)


def test_predictions_minimize_out_of_place_distance(spark, profiles):
    expected_profiles = {
        lang: reference_profile(
            " ".join(text for text, label in EXAMPLES if label == lang), 100
        )
        for lang in SYLLABLES
    }
    assert {
        lang: grams.tolist() for lang, grams in profiles.ngrams.items()
    } == expected_profiles

    def predict_language(text):
        doc_profile = reference_profile(text, 40)
        distance, lang = min(
            (
                sum(
                    abs(lang_profile.index(gram) - n) if gram in lang_profile else 100
                    for n, gram in enumerate(doc_profile)
                ),
                lang,
            )
            for lang, lang_profile in expected_profiles.items()
        )
        return lang, 1 - distance / (100 * len(doc_profile))

    texts = [generate_text("new", n, lang) for lang in SYLLABLES for n in (3, 500)] + [
        "漢字"
    ]
    assert [predict_language(text)[0] for text in texts] == [
        "aa",
        "aa",
        "bb",
        "bb",
        "cc",
        "cc",
        "aa",
    ]
    result = profiles.identify(create_texts_df(spark, enumerate(texts))).drop("text")
    assert_rows(result, [(n, *predict_language(text)) for n, text in enumerate(texts)])


def test_identify_handles_edge_case_rows(spark, profiles):
    mixed_language_text = (
        generate_text(0, 2000, "aa") + " " + generate_text(0, 40_000, "bb")
    )
    docs = create_texts_df(
        spark,
        [*EDGE_CASE_ROWS, (1, "42 + 1 ½"), (2, mixed_language_text)],
        score="clash",
        lang="cc",
    )
    rows = profiles.identify(docs).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= row.score <= 1 for row in rows
    )
    undetermined = {row.doc_id: row.score for row in rows if row.lang_pred == "und"}
    assert undetermined == dict.fromkeys([900, 901, 902, None, 1], 0)
    assert {row.doc_id: row.lang_pred for row in rows if row.doc_id in (2, 905)} == {
        2: "bb",
        905: "aa",
    }
    assert profiles.identify(docs.limit(0)).count() == 0


def test_empty_training_set_predicts_undetermined(spark):
    profiles = LanguageProfiles.train(create_df(spark, [], SCHEMA))
    assert_rows(
        profiles.identify(create_texts_df(spark, [(1, "word")])),
        [(1, "word", "und", 0.0)],
    )


def test_query_accuracy_on_held_out_documents(spark, data_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_table_rows(data_dir, "documents")
    }
    rows = queries.predicted_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in languages
    }
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.95
    )


def test_train_rejects_too_many_languages_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 values"):
        LanguageProfiles.train(
            spark.range(3).selectExpr("'text' AS text", "string(id) AS lang")
        )
