"""wardbook: a hospital-discharge warehouse on Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (readers,
writers, column-oriented JSON), ``operators`` (DataFrame operators),
``plans`` (jobs over landed tables) and ``streaming`` (Structured Streaming
jobs over a landing folder).
"""
