"""Job entry points. Each job takes a SparkSession and an input directory and returns its result as a DataFrame.

Jobs that also write tables or reports accept an ``output_dir``. If it is omitted, they write to a new directory under
``spark.checkpoint.dir``. Each module has a ``*_sql`` counterpart with the DuckDB reference queries used by the tests.
"""
