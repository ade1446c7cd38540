"""coverstats: product popularity, word statistics and k-center clustering on Spark.

Every operator takes and returns Spark DataFrames. The subpackages are:

- ``functions``: column expressions (tokeniser, UTF-16 length, id parsing, distances).
- ``sources``: readers and loaders that turn raw tables and files into typed rows.
- ``operators``: the relational and clustering operators.
- ``plans``: end-to-end jobs that read named tables from a folder and run an operator.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
