"""Title normalization for matching duplicate movies."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_replace, trim
from pyspark.sql.types import StringType


def normalize_title(title: Column | str = "title") -> Column:
    """Normalize a title to lowercase Unicode NFC, with spaces and tabs collapsed and trimmed."""

    # Use a UDF because Spark has no Unicode normalization, and its lowercasing can be locale-dependent (per config).
    @arrow_udf(StringType())
    def normalize_udf(titles: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and unicodedata.normalize("NFC", text).lower()
                for text in titles.to_pylist()
            ],
            "string",
        )

    return normalize_udf(trim(regexp_replace(title, "[ \t]+", " "))).alias(
        "clean_title"
    )
