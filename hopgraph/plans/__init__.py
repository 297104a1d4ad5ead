"""Named queries over a directory that contains the standard tables as `<name>.parquet`.

Each takes `(spark, tables)` and returns a DataFrame. A query that also writes tables takes an optional
`output` directory, which defaults to a new one under `spark.checkpoint.dir`.

Most queries have a matching `*_SQL` constant: a reference implementation in plain DuckDB SQL that is not
meant to scale. The tests compare the two results.
"""
