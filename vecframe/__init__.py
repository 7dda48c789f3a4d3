"""vecframe: clustering and classification of large feature-vector tables on Spark.

Every job takes and returns DataFrames. Models are small tables or small
Python objects; data rows never pass through the Spark driver.

Sub-packages:

* ``functions``  - column expressions (vector math, validity checks, hashes, text).
* ``sources``    - table loaders, raw text parsers and file sinks.
* ``operators``  - table-level jobs: ranking, sampling, binning, clustering,
  classification and evaluation.
* ``plans``      - named end-to-end jobs that read a folder of input tables.
* ``streaming``  - Structured Streaming versions of ingestion and scoring.
"""

__version__ = "0.1.0"
