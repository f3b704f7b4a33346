"""Entry points for running each job against a data directory.

Each public function takes `(spark, data_dir)`, runs its job over full tables and returns the result.
Any output is written to a new directory under `spark.checkpoint.dir`. Where a result can be expressed
in SQL, an equivalent DuckDB query named after the function is defined next to it, and the tests
compare the two.
"""
