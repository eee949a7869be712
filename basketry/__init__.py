"""basketry: clickstream analytics on Spark.

From a table of online-shop view, cart and purchase events, basketry computes
traffic and brand summaries, labelled cart features, RFM customer segments,
purchase classifiers (including a stacked ensemble) and their evaluation
tables. Every job is a Spark DataFrame or MLlib plan; see ``basketry.plans``
for the runnable jobs and ``basketry.operators`` for the building blocks.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle basketry's Python functions (pandas UDF bodies) by value.

    Executors then need no installed copy of the package to run them.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
