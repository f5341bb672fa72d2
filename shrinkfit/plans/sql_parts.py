"""Common table expressions (CTEs) used to build the DuckDB reference SQL for each query.

They implement each rule as directly as possible, using whole-table windows and one fit per lambda,
and deliberately share no code with the Spark implementation.
"""

from __future__ import annotations


def build_statement(*parts: str) -> str:
    """Combine CTEs and a final SELECT into a single statement."""
    *ctes, select = (part.strip() for part in parts)
    return "WITH " + ",\n".join(ctes) + "\n" + select


COMPLETE_PREDICATE = "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL"
RATING_DAY = "(DATE '1970-01-01' + CAST(ts // 86400 AS INTEGER))"

FILMS_CTE = r"""
films AS (
    SELECT *,
        nullif(regexp_extract(genres, '[A-z]{1,11}'), '') AS main_genre,
        list_distinct([trim(entry, ' ') FOR entry IN string_split(genres, '|') IF trim(entry, ' ') <> '']) AS singles,
        TRY_CAST(regexp_extract(title, '\(([0-9]{4})\) *$', 1) AS INTEGER) AS release_year
    FROM movies)"""

# History and feed ratings with no null required fields, enriched with movie attributes from the catalogue.
RATED_CTES = f"""{FILMS_CTE},
history AS (
    SELECT *, CAST(year({RATING_DAY}) - release_year AS INTEGER) AS age_years
    FROM ratings LEFT JOIN films USING (item_id) WHERE {COMPLETE_PREDICATE}),
feed AS (
    SELECT *, CAST(year({RATING_DAY}) - release_year AS INTEGER) AS age_years
    FROM rating_feed LEFT JOIN films USING (item_id) WHERE {COMPLETE_PREDICATE})"""

ARCHIVE_RATINGS_CTES = r"""
rating_fields AS (
    SELECT *, [trim(field, ' ' || chr(9) || chr(13)) FOR field IN string_split(line, '::')] AS f FROM rating_lines),
rating_verdicts AS (
    SELECT *, CASE
        WHEN f = [''] THEN 'blank'
        WHEN len(f) <> 4 THEN 'field_count'
        WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'user_id'
        WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'item_id'
        WHEN NOT regexp_full_match(f[3], '[0-9]+(\.[05]0*)?') THEN 'rating'
        WHEN NOT coalesce(TRY_CAST(f[3] AS DOUBLE) BETWEEN 0.5 AND 5, false) THEN 'rating'
        WHEN NOT regexp_full_match(f[4], '[0-9]{1,10}') THEN 'ts' END AS reason
    FROM rating_fields),
archive_ratings AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
        TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS ts
    FROM rating_verdicts WHERE reason IS NULL)"""

ARCHIVE_MOVIES_CTES = r"""
movie_fields AS (
    SELECT line_no, line,
        CASE WHEN regexp_full_match(f[1], '[ \t]*[0-9]{1,18}[ \t]*')
            THEN TRY_CAST(regexp_extract(f[1], '[0-9]+') AS BIGINT) END AS item_id,
        coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), '::') AS f FROM movie_lines)),
archive_movies AS (
    SELECT item_id, title, genres FROM movie_fields WHERE item_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY item_id))"""

ARCHIVE_CTES = f"""{ARCHIVE_RATINGS_CTES}, {ARCHIVE_MOVIES_CTES},
archive AS (SELECT * FROM archive_ratings LEFT JOIN archive_movies USING (item_id))"""


def stratified_sample_ctes(source: str, seed: int) -> str:
    """Build ``<source>_drawn``, which adds a ``stratum`` column and a ``drawn`` flag marking the sampled rows."""
    return f"""
{source}_cuts AS (SELECT DISTINCT unnest(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1])) AS cut FROM {source}),
{source}_strata AS (
    SELECT *, CAST(greatest(1, (SELECT count(*) FROM {source}_cuts WHERE cut < rating)) AS INTEGER) AS stratum
    FROM {source}),
{source}_drawn AS MATERIALIZED (
    SELECT *, row_number() OVER (
            PARTITION BY stratum ORDER BY md5(concat_ws('|', {seed}, user_id, item_id, ts, CAST(2 * rating AS INTEGER)))
        ) <= (count(*) OVER (PARTITION BY stratum) + 9) // 10 AS drawn
    FROM {source}_strata)"""


def _holdout_ctes(source: str, seed: int, holdout: str, train: str) -> str:
    return f"""{stratified_sample_ctes(source, seed)},
{source}_held AS (
    SELECT * EXCLUDE (stratum, drawn), drawn
        AND user_id IN (SELECT user_id FROM {source}_drawn WHERE NOT drawn)
        AND item_id IN (SELECT item_id FROM {source}_drawn WHERE NOT drawn) AS held
    FROM {source}_drawn),
{holdout} AS (SELECT * EXCLUDE (held) FROM {source}_held WHERE held),
{train} AS (SELECT * EXCLUDE (held) FROM {source}_held WHERE NOT held)"""


def split_ctes(source: str = "history") -> str:
    """Build ``validation``, ``dev``, ``test`` and ``train``, plus ``labelled`` with every row and its ``split``."""
    return f"""{_holdout_ctes(source, 1, "validation", "dev")}, {_holdout_ctes("dev", 2, "test", "train")},
labelled AS (
    SELECT *, 'train' AS split FROM train UNION ALL SELECT *, 'test' FROM test
    UNION ALL SELECT *, 'validation' FROM validation)"""


def model(source: str = "history", lams: str = "[4.6]", name: str = "fit") -> str:
    """Build ``<name>_items``, ``<name>_users`` and ``<name>_genres``, with the fitted effects for each lambda."""
    return f"""
{name}_rows AS (
    SELECT user_id, item_id, genres, rating, (SELECT avg(rating) FROM {source}) AS mu,
        unnest(CAST({lams} AS DOUBLE[])) AS lam
    FROM {source}),
{name}_items AS (
    SELECT lam, item_id, mu, count(*) AS n_i, sum(rating - mu) AS s, sum(rating - mu) / (count(*) + lam) AS b_i
    FROM {name}_rows GROUP BY lam, item_id, mu),
{name}_users AS (
    SELECT lam, user_id, count(*) AS n_u, sum(rating - mu - b_i) / (count(*) + lam) AS b_u
    FROM {name}_rows JOIN {name}_items USING (lam, item_id, mu) GROUP BY lam, user_id),
{name}_genres AS (
    SELECT lam, genres, count(*) AS n_g, sum(rating - mu - b_i - b_u) / (count(*) + lam) AS b_g
    FROM {name}_rows LEFT JOIN {name}_items USING (lam, item_id, mu) LEFT JOIN {name}_users USING (lam, user_id)
    GROUP BY lam, genres)"""


def scoring_ctes(target: str, name: str = "fit") -> str:
    """Build ``scored_<target>``: effects and residuals per lambda, for rows whose user and item were seen in training.

    ``e0`` to ``e3`` are the residuals after subtracting the global mean and the first zero to three effects.
    """
    # Left joins force the join order. Otherwise DuckDB joins the effect tables to each other on lam alone.
    return f"""
scored_{target} AS (
    SELECT t.*, mu, n_i, b_i, n_u, b_u, b_g, rating - mu AS e0, rating - mu - b_i AS e1,
        rating - mu - b_i - b_u AS e2, rating - mu - b_i - b_u - b_g AS e3
    FROM (SELECT *, unnest((SELECT list(DISTINCT lam) FROM {name}_items)) AS lam FROM {target}) t
    LEFT JOIN {name}_items i ON t.item_id = i.item_id AND t.lam = i.lam
    LEFT JOIN {name}_users u ON t.user_id = u.user_id AND t.lam = u.lam
    LEFT JOIN {name}_genres g ON t.genres IS NOT DISTINCT FROM g.genres AND t.lam = g.lam
    WHERE coalesce(n_i + n_u, 0) > 0)"""


# Mean residual per user-item pair, and the item-item cosine similarity of those residuals.
COSINE_CTES = f"""{scoring_ctes("history")},
entries AS (SELECT user_id, item_id, avg(e2) AS v FROM scored_history GROUP BY ALL),
cosines AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS n_common,
        sum(a.v * b.v) / sqrt(sum(a.v * a.v) * sum(b.v * b.v)) AS similarity
    FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY ALL HAVING count(*) >= 5 AND least(sum(a.v * a.v), sum(b.v * b.v)) >= 1e-12)"""


def rmse_expr(residual: str) -> str:
    """Return an aggregate expression for the RMSE of ``residual``."""
    return f"sqrt(avg(pow({residual}, 2)))"


def is_best(metric: str, tie_breakers: str = "lam", per: str = "") -> str:
    """Return a window expression that flags the row with the lowest non-null ``metric``."""
    return f"{metric} IS NOT NULL AND row_number() OVER ({per} ORDER BY round({metric}, 9) NULLS LAST, {tie_breakers}) = 1"


def histogram_query(values_query: str, bins: int) -> str:
    """Build a histogram query returning ``bin, lo, hi, n`` for column ``x`` of ``values_query``."""
    return f"""
SELECT * FROM (
    WITH ranged AS (SELECT x, min(x) OVER () AS lowest, (max(x) OVER () - lowest) / {bins - 1} AS w FROM ({values_query})),
    binned AS (
        SELECT lowest, w, CASE WHEN w = 0 THEN 0
            ELSE CAST(greatest(ceil(x / w - 0.5 - 1e-8), floor(lowest / w + 0.5 + 1e-8)) AS BIGINT) END AS bin
        FROM ranged),
    axis AS (SELECT lowest, w, unnest(range(min(bin), max(bin) + 1)) AS bin FROM binned GROUP BY lowest, w)
    SELECT bin, IF(w = 0, lowest, (bin - 0.5) * w) AS lo, IF(w = 0, lowest, (bin + 0.5) * w) AS hi,
        (SELECT count(*) FROM binned WHERE binned.bin = axis.bin) AS n
    FROM axis)"""
