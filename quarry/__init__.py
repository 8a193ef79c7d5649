"""quarry: stored web pages -> typed records -> cleaned tables -> keyed state -> queries, on Spark.

Subpackages:

* ``sources``   - scans of stored pages, staged CSV and document collections
* ``functions`` - column expressions and the per-page HTML helpers
* ``operators`` - extraction, cleaning, keyed-state, pagination and document operators
* ``plans``     - the jobs: live market, price history, title catalogue, company
                  directory, documents, run logs and the run ledger
* ``streaming`` - the same jobs over page streams, with checkpoints
"""

__version__ = "0.1.0"
