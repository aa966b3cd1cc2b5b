"""colonyframe: build training datasets from annotated culture-plate images with Spark.

The package turns a collection of plate photos and their JSON bounding-box annotations into a
segmentation set (images resized to a fixed size, boxes rescaled to match) and a classification
set (one crop per box, in a folder per class), reporting every bad sample as a row instead of
stopping. Around that core it offers the table analytics a data team runs on the same cluster:
filters, joins, aggregations, profiling, batching, simple models and graph traversals.

Every operator is a function from DataFrames to DataFrames that takes the caller's SparkSession;
nothing is collected to the driver. Sub-packages:

``functions``  column expressions (paths, box arithmetic, annotation JSON)
``sources``    file listings, annotation and image readers, table connectors
``sinks``      keyed file writer and table writers
``operators``  sample pairing, label transforms, pixel kernels, table operators, batching, ML, graphs
``plans``      the dataset builds and the reports composed from the operators
``streaming``  the dataset build over a stream of arriving files
``codec``      JVM image decode / JPEG encode UDFs
``jobs``       ready-made jobs that read a folder of Parquet tables
"""

__version__ = "0.1.0"
