"""netloom: map extracts to topological networks and network queries on Spark.

The package turns the node and way rows of a map extract into vertex and edge
tables for pedestrian, waterway, power, road or user-defined profiles, and
answers reachability, watershed and shortest-path queries over them, all as
DataFrame jobs that partition and shuffle their work across a cluster.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to Python
    workers (grouped pandas kernels, the PBF data source), so executors need no
    installed copy of the package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
