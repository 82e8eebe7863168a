"""basketlens: customer segmentation of retail invoice lines on Apache Spark.

The library turns invoice lines into per-customer spending, cart and item
features, standardizes them, extracts principal components, clusters
customers with k-means and measures how far two groupings agree.  Every
stage is a composable ``DataFrame -> DataFrame`` function; the ``plans``
package wires them into jobs that read tables and write stage outputs.

Sub-packages:

* ``sources``   -- table readers, CSV readers and writers, export-file parsing
* ``functions`` -- column expressions shared by several operators
* ``operators`` -- relational and model operators over DataFrames
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
