"""strata: composable Spark DataFrame jobs that turn dirty retail transaction
feeds into query-ready star schemas (bronze, silver, gold).

Subpackages:

* ``functions``  column expressions (timestamp layouts, seeded draws, location names)
* ``sources``    raw source tables and the versioned Parquet table store
* ``operators``  DataFrame -> DataFrame building blocks (cleansing, SCD2, star schema,
                 layout, quality checks, reports, test-data generation)
* ``plans``      end-to-end jobs that read source folders and write tables
* ``streaming``  Structured Streaming versions of the bronze, silver, fact and
                 customer-dimension loads
"""

__version__ = "0.1.0"
