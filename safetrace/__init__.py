"""safetrace: vehicle-safety analytics on Spark.

Cleans raw recall, complaint and investigation flat files, profiles their
quality, chunks and embeds narratives, reduces and searches vectors, scores
retrieval, and builds and queries a property graph held as node and edge
DataFrames. Every job is a DataFrame plan; Python workers are used only for
Unicode normalization, text encoders and dense vector math.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialize this package's functions by value into Python tasks.

    Executors then run UDFs and Arrow functions without the package being
    installed on them.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
