"""postflow: text analytics and classification of short posts on Spark.

The library is organised by what a data team composes:

* ``postflow.functions`` - Column -> Column text expressions (tokenizers,
  cleaning, n-grams, status JSON parsing). All run inside the JVM.
* ``postflow.operators`` - DataFrame -> DataFrame jobs (corpus handling,
  vocabulary, scoring, evaluation, status ingestion, feed analytics).
* ``postflow.sources`` - table and CSV readers and writers.
* ``postflow.streaming`` - Structured Streaming sources, sinks and
  stateful jobs (windowed labelling, quotas, running counts).
* ``postflow.plans`` - ready-made jobs over a folder of tables, each a
  function of ``(spark, folder)`` returning a DataFrame.
"""

__version__ = "0.1.0"
