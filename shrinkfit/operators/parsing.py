"""Parse raw archive lines into typed rows. Every line is either parsed or rejected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from shrinkfit.functions import lines as formats
from shrinkfit.operators.lookup import LookupTable, lookup


def _parse_rating_fields() -> dict[str, Column]:
    field_types = {
        "user_id": "bigint",
        "item_id": "bigint",
        "rating": "double",
        "ts": "bigint",
    }
    return {
        name: formats.nth_field("line", position).try_cast(field_types[name])
        for position, name in enumerate(field_types, start=1)
    }


def validate_rating_lines(lines: DataFrame) -> DataFrame:
    """Add a ``valid`` flag to each ``line``, plus the four typed fields if valid or a rejection ``reason`` if not."""
    is_valid = col("valid")
    fields = {
        name: when(is_valid, field) for name, field in _parse_rating_fields().items()
    }
    flagged_df = lines.withColumn("valid", formats.is_rating_line("line"))
    return flagged_df.withColumns(
        {**fields, "reason": when(~is_valid, formats.rating_line_error("line"))}
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse each valid ``line`` into a rating, keeping duplicates."""
    fields = (field.alias(name) for name, field in _parse_rating_fields().items())
    return lines.where(formats.is_rating_line("line")).select(*fields)


def get_rejected_ratings(lines: DataFrame) -> DataFrame:
    """Return the lines that ``parse_ratings`` rejects, with their ``reason``."""
    return lines.where(~formats.is_rating_line("line")).withColumn(
        "reason", formats.rating_line_error("line")
    )


def parse_movie_fields(lines: DataFrame) -> DataFrame:
    """Add ``item_id`` (null if invalid) and the raw ``title`` and ``genres`` from each ``line``."""
    item_id, title, genres = formats.split_fixed(
        formats.strip_carriage_return("line"), 3
    )
    return lines.withColumns(
        {"item_id": formats.parse_id(item_id), "title": title, "genres": genres}
    )


def parse_movies(lines: DataFrame) -> DataFrame:
    """Parse one movie per valid id, deduplicating by keeping the line with the highest ``line_no``."""
    valid_df = parse_movie_fields(lines).where("item_id IS NOT NULL")
    latest_df = valid_df.groupBy("item_id").agg(
        expr("max_by(struct(title, genres), line_no) AS film")
    )
    return latest_df.select("item_id", "film.*")


def get_invalid_movies(lines: DataFrame) -> DataFrame:
    """Return the lines without a valid id, with their ``reason``: 'blank' or 'item_id'."""
    reason = when(formats.is_blank("line"), "blank").otherwise("item_id")
    return (
        parse_movie_fields(lines)
        .where("item_id IS NULL")
        .select(*lines.columns, reason.alias("reason"))
    )


def get_superseded_movies(lines: DataFrame) -> DataFrame:
    """Return the valid lines replaced by a later line for the same movie, with ``reason`` 'superseded'."""
    valid_df = parse_movie_fields(lines).where("item_id IS NOT NULL")
    duplicate_ids_df = (
        valid_df.groupBy("item_id")
        .agg(expr("max(line_no) AS last_line"), expr("count(*) AS n"))
        .where("n > 1")
    )
    superseded_df = lookup(
        valid_df, LookupTable.store(duplicate_ids_df, "item_id")
    ).where("line_no < last_line")
    return superseded_df.selectExpr(*lines.columns, "'superseded' AS reason")
