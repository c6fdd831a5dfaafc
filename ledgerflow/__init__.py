"""ledgerflow: a Spark-native engine for personal-spending ledgers of any size.

The package validates and normalises expense requests sent as JSON, applies
inserts, replacements and deletes in arrival order, and reports category and
monthly totals, shares and summaries. Everything is expressed with DataFrame
operators and built-in column functions so that Catalyst can prune, push down
and plan the work across a cluster.

Layout:

* ``functions``  column expressions (JSON fields, dates, money, validation rules)
* ``sources``    readers and writers for the ledger table and the request logs
* ``operators``  reusable DataFrame operators (dense id assignment, as-of scans)
* ``plans``      the jobs: reports, request handling, log replay
* ``streaming``  Structured Streaming versions of the request jobs
"""

__all__ = ["schema"]
