"""Predefined queries over a data directory. Each is a function of `(spark, data_dir)`.

They connect the tables in `cellcast.sources.tables` to the operators, models and jobs. Queries that
write output use a new directory under `spark.checkpoint.dir`; call the job directly to choose the
output path. The `sql` directory contains DuckDB SQL equivalents of most of the queries.
"""
