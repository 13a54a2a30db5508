"""mixspark: Spark jobs for three-component mixture experiments.

Validate trial tables, split them by study, build order-invariant features,
train and score response networks, evaluate and gate models, detect drift
and degradation as batches arrive, and search the composition simplex for
promising regions, for every study or request of a table in one job.
"""

from pyspark import cloudpickle as _cloudpickle

# Python tasks receive this package's functions by value, so executors need
# no installed copy of it.
_cloudpickle.register_pickle_by_value(__import__("sys").modules[__name__])

__all__ = ["spec"]
