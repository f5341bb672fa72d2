import numpy as np
import pytest

from shrinkfit.llm.bloom import LogFrequencyFilter
from shrinkfit.llm.language_id import LanguageProfiles, ProfileShape
from shrinkfit.llm.language_model import NgramModel
from shrinkfit.llm.multi_index import MultiIndex
from shrinkfit.llm.storage import load_model, save_model
from shrinkfit.sources import files
from tests.llm.corpus import SYLLABLES, generate_text, create_texts_df
from tests.support import assert_rows, create_df, to_sorted_rows, stop


def test_interrupted_save_preserves_previous_model(spark, tmp_path, monkeypatch):
    path = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        load_model(spark, path)
    for size in (1, 2):
        save_model(spark.range(size), path, size=size)
    monkeypatch.setattr(files, "touch", stop)
    with pytest.raises(InterruptedError):
        save_model(spark.range(3), path, size=3)
    model_df, settings = load_model(spark, path)
    assert (model_df.count(), settings) == (2, {"size": 2})


def test_language_model_round_trip_preserves_scores(spark, tmp_path):
    docs = create_texts_df(spark, [(n, generate_text(n % 7, 50)) for n in range(20)])
    model = NgramModel.train(
        docs.where("doc_id % 7 > 0"), 3, LogFrequencyFilter(base=2.0, bits_per_entry=6)
    )
    model.save(str(tmp_path))
    loaded = NgramModel.load(spark, str(tmp_path))
    assert_rows(
        loaded.score(docs, with_base=True),
        to_sorted_rows(model.score(docs, with_base=True)),
    )


@pytest.mark.parametrize("n_entries", [0, 200])
def test_index_round_trip_preserves_neighbours(spark, tmp_path, n_entries):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(200, 5)).tolist()))
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    index = MultiIndex.build(vectors.where(f"vec_id < {n_entries}"))
    query_vectors = vectors.where("vec_id % 20 = 0")
    index.save(str(tmp_path))
    loaded = MultiIndex.load(spark, str(tmp_path))
    assert_rows(
        loaded.search(query_vectors, 3, depth=10),
        to_sorted_rows(index.search(query_vectors, 3, depth=10)),
    )


@pytest.mark.parametrize("languages", [[], list(SYLLABLES)])
def test_language_profiles_round_trip_preserves_predictions(spark, tmp_path, languages):
    examples = create_df(
        spark,
        [(generate_text(0, 300, lang), lang) for lang in languages],
        "text STRING, lang STRING",
    )
    profiles = LanguageProfiles.train(examples, ProfileShape(3, 30, 80))
    profiles.save(spark, str(tmp_path))
    docs = create_texts_df(
        spark, enumerate([*(generate_text(1, 40, lang) for lang in SYLLABLES), "漢字"])
    )
    assert_rows(
        LanguageProfiles.load(spark, str(tmp_path)).identify(docs),
        to_sorted_rows(profiles.identify(docs)),
    )
