"""tillroll: Spark jobs for online-retail invoice lines.

The package turns raw invoice-line CSV deliveries into cleaned line tables
(product, sales and customer views), sales summaries, product rankings,
cancellation rates and recency/frequency/monetary customer segments, and
writes tables and CSV reports for dashboards.

Layout:

* ``functions`` - column expressions shared by every job (exact money,
  cancel flags, code cleaning, lenient typing of CSV text).
* ``sources``   - table and CSV readers and writers, storage locations.
* ``operators`` - reusable distributed operators (exact global ranking and
  tiling, histograms, frequency sketches).
* ``plans``     - the jobs themselves, one module per subject area.
* ``streaming`` - Structured Streaming versions of the loading and
  summary jobs.
"""

__version__ = "0.1.0"
