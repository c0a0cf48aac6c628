"""moneytrail: anti-money-laundering analytics on Spark DataFrames.

The package turns a ledger of bank transfers into typology alerts, explainable
account risk scores, analytical reports, money-flow graph metrics, suspicious
activity report drafts and account lookups.  Every operator is a function from
DataFrames to a DataFrame, so Catalyst plans the whole chain and the work is
spread over the cluster.

Layout:

* ``sources``   – reading stored tables, parsing the raw transfer feed,
  versioned table writes.
* ``operators`` – alerts, scoring, reports, graph algorithms, SAR drafts and
  lookups.
* ``functions`` – reusable column expressions (exact rounding, formatting).
* ``plans``     – end-to-end jobs that chain operators and store results.
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

from moneytrail.config import Thresholds

__all__ = ["Thresholds"]
__version__ = "0.1.0"
