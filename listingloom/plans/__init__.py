"""Job entry points. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs that parse HTML also take a site ``profile``.
"""
