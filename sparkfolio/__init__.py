"""sparkfolio: applied data-science jobs written as Spark DataFrame plans.

The package is organised by role:

* ``sources``   -- typed readers and writers (Parquet tables, CSV, workbooks, images, model store).
* ``functions`` -- column-expression builders (dates, slabs, numeric text, text cleaning, statistics).
* ``operators`` -- reusable DataFrame -> DataFrame steps (profiling, cleaning, features, windows,
  metrics, models, recommendation, text vectors).
* ``plans``     -- the business jobs composed from those steps (courier billing, retail sales,
  lending, credit, campaign, ratings, reviews, images).
* ``streaming`` -- Structured Streaming scoring.
"""

__version__ = "0.1.0"
