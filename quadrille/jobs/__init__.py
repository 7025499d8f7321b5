"""Built-in jobs. Each takes a SparkSession and a source and returns a DataFrame.

A source is a directory of Parquet tables or a mapping from input names to raw files; see
:mod:`quadrille.jobs.inputs`. Jobs that write files also take an ``output`` path. If it is
omitted, they write to a new directory in the Spark warehouse and log its location.
"""
