"""Named jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Additional options are keyword arguments. Jobs that write output accept an ``output_dir``, which defaults to shared
scratch space that lasts for the lifetime of the application. Where a job can be expressed in DuckDB SQL, the matching
``_sql`` module provides a reference query, and the tests compare the two results.
"""
