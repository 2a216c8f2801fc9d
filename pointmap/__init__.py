"""pointmap: turn large tables into 2-D and 3-D maps of their rows on Spark.

The package is a set of DataFrame-in, DataFrame-out functions:

* ``sources``   read delimited text held as lines, workbooks, files on disk, and the portal tables;
* ``functions`` column expressions shared by the operators (missing tokens, rounding, colours, sizes);
* ``operators`` feature preparation, PCA, neighbour graphs, t-SNE and UMAP layouts, summaries and plot data;
* ``plans``     whole jobs: view validation, the embedding pipeline, the result store and the catalogue;
* ``streaming`` Structured Streaming jobs over the change log and the survey table.
"""

import sys

from pyspark import cloudpickle

# Python helpers that run on executors (Arrow batch kernels, small parsers) travel with each
# task, so workers need no copy of this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
