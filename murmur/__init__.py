"""murmur: chat and short-text analytics on Spark.

The package parses and normalises chat messages, profiles labelled corpora,
builds TF-IDF and embedding features, trains and selects sentiment
classifiers, clusters documents, models topics and tracks sentiment,
engagement and trending topics per channel, on tables and on streams.

Layout:

- ``murmur.functions``: Column-to-Column expressions (text rules, tokenisers,
  n-grams, time helpers). All run inside the JVM.
- ``murmur.sources``: readers and writers for corpus exports, raw chat lines,
  message-bus envelopes and the model-search trial log.
- ``murmur.operators``: DataFrame-to-DataFrame operators (profiles, samples,
  features, classifiers, metrics, vector joins, clustering, topics).
- ``murmur.streaming``: Structured Streaming jobs and their state functions.
- ``murmur.plans``: whole jobs bound to tables in a folder, one function per
  job taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value inside Python UDFs.

    Grouped pandas kernels defined here then run on executors that do not
    have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_by_value()
