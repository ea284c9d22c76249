"""tabaudit: census table preparation, model scoring and fairness, privacy and explanation audits on Spark."""


def _ship_by_value() -> None:
    """Pickle this package's functions and classes by value inside Spark tasks.

    Vectorized UDFs and ``mapInPandas`` functions refer to helpers in this
    package; by-value pickling sends that code with each task, so executors
    need not have the package installed or on their path.
    """
    try:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_by_value()
