"""Named queries over a folder of Parquet tables.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output
also take ``output_dir``, which defaults to a scratch folder. Each ``<QUERY>_SQL`` constant is the
query's reference implementation in plain DuckDB SQL; the tests check that the two results match.

Queries that use train, test and validation sets reuse saved sets if ``data_dir`` or ``output_dir`` contains
them, as a study's output folder does. In that case, neither the rating history nor the catalogue is required.
"""
