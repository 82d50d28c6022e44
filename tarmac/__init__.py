"""tarmac: flight-delay data preparation, modelling and evaluation on Apache Spark.

The package is organised by role:

* ``tarmac.functions``  - column expressions (parsing, labels, keys)
* ``tarmac.sources``    - CSV and Parquet readers and writers
* ``tarmac.operators``  - DataFrame -> DataFrame building blocks
  (cleaning, weather, ranking/sampling, features, metrics, models)
* ``tarmac.plans``      - end-to-end jobs over a folder of input tables
* ``tarmac.streaming``  - Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
