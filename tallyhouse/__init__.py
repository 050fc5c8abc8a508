"""tallyhouse: business analytics and record-keeping jobs on Apache Spark.

The package turns a retailer's sales ledger, an expense ledger, a stock room,
a blog and a web shop with its account service into reports and derived
tables.  Every operator is a function from DataFrames to DataFrames that
Catalyst plans; the ``plans`` package wires operators to tables stored as
Parquet and exposes one entry function per report or job.
"""

from tallyhouse.session import build_session, scratch_dir
from tallyhouse.tables import TableSource

__all__ = ["build_session", "scratch_dir", "TableSource"]
