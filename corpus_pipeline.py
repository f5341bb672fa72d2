"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All stages except the last
preserve their input columns. Extra columns pass through regardless of name, texts are never truncated, and empty
input produces empty output.

All stages share the same executors, so they send text to Python in small batches. ``run`` restores the batch size
config on exit. A stage called directly leaves it set on the session, because its result is evaluated lazily.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from shrinkfit.llm.batches import small_batch_conf
from shrinkfit.llm.importance import importance_resample
from shrinkfit.llm.language_id import LanguageProfiles
from shrinkfit.llm.near_duplicates import drop_near_duplicates
from shrinkfit.llm.packing import pack
from shrinkfit.llm.queries import RANK_FILE, load_tokenizer, read
from shrinkfit.llm.repeats import remove_repeats
from shrinkfit.llm.stages import table_fingerprint, run_stages
from shrinkfit.session import build_session, overriding
from shrinkfit.sources.scratch import create_scratch_folder
from shrinkfit.sources.tables import table_path

# Text in a known language scores several times this threshold; text in an unknown script scores near zero.
MIN_LANGUAGE_SCORE = 0.1
SEQUENCE_TOKENS = 2048
# High enough that a source dominating the corpus can still fill sequences with its short documents.
PIECES_PER_SOURCE = 16

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_batches(stage: Stage) -> Stage:
    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, value in small_batch_conf(spark).items():
            spark.conf.set(key, value)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_batches
def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled good as the target distribution.

    Null and blank texts get a neutral weight. Duplicate rows are kept or dropped together, and ties at the cutoff
    are kept. All documents are kept unless the labels include both good and bad examples.
    """
    labels = read(spark, sf_dir, "labels")
    return _apply_filter(
        docs, lambda texts: importance_resample(texts, labels).where("selected")
    )


@_with_small_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match any language in the ``lang`` column, and set ``lang`` to the detected language.

    Null texts and texts without letters are dropped. Ties are broken by language name, and duplicate rows get the
    same result. A row's own ``lang`` may be null; if it is null in every row, the input is returned unchanged.
    """
    profiles = LanguageProfiles.train(docs)

    def filter_by_language(texts: DataFrame) -> DataFrame:
        identified = profiles.identify(texts).where(col("score") >= MIN_LANGUAGE_SCORE)
        return identified.withColumn(
            "document", col("document").withField("lang", col("lang_pred"))
        )

    return _apply_filter(docs, filter_by_language) if profiles.ngrams else docs


@_with_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id in each group.

    Rows with the same id and text are reduced to one. Rows with no id or no words never match any other document.
    """
    return drop_near_duplicates(docs)


@_with_small_batches
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 100 bytes or more that occur earlier in the corpus, and recompute ``n_chars``.

    The corpus is ordered by id, then by the text's CRC-32; among identical rows, one counts as the first occurrence.
    A document is dropped if all of its text is removed. Null and empty texts are kept.
    """
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("bigint"))


@_with_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``SEQUENCE_TOKENS`` tokens, chunking any that are too long.

    Each chunk has its ``token_ids`` and its document's detected language as ``lang_pred``. Duplicate rows are packed
    separately, and chunks of equal length are packed in id order. Null and empty texts are not assigned a bin.
    """
    labelled = docs.withColumn("lang_pred", col("lang"))
    return pack(
        labelled,
        SEQUENCE_TOKENS,
        PIECES_PER_SOURCE,
        tokenizer=load_tokenizer(),
        labels=["lang_pred"],
    )


STAGES = [
    ("quality", select_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is materialized, then deleted after the next completes.

    Given the same ``work_dir`` and unchanged inputs, an interrupted run resumes from its last completed stage. Without
    ``work_dir``, outputs are stored in the shared scratch directory for the lifetime of the application.
    """
    input_fingerprints = [
        table_fingerprint(spark, table_path(sf_dir, name))
        for name in ("documents", "labels")
    ]
    run_fingerprint = repr(
        [
            *input_fingerprints,
            MIN_LANGUAGE_SCORE,
            SEQUENCE_TOKENS,
            PIECES_PER_SOURCE,
            RANK_FILE,
        ]
    )
    stages = {name: partial(stage, spark, sf_dir=sf_dir) for name, stage in STAGES}
    with overriding(spark, small_batch_conf(spark)):
        return run_stages(
            read(spark, sf_dir, "documents"),
            stages,
            work_dir or create_scratch_folder(spark, "pipeline"),
            run_fingerprint,
        )


def _apply_filter(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter on ``doc_id, text`` with ``filter_fn``. Each row is wrapped in a struct to avoid column collisions."""
    return filter_fn(
        docs.select("doc_id", "text", struct("*").alias("document"))
    ).select("document.*")


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    parser.add_argument(
        "--work",
        help="shared folder for the stages' results, from which a stopped run goes on",
    )
    options = parser.parse_args()
    run(build_session(), options.tables, options.work).write.parquet(options.output)


if __name__ == "__main__":
    main()
