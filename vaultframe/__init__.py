"""vaultframe: retail-banking data jobs on Apache Spark.

Reports, risk metrics, loan scoring, data-quality checks, ordered cash and card
ledgers and change rules, written as DataFrame and Structured Streaming jobs over
a folder of bank tables.

Layout:
    sources    declared schemas, typed reads, flattening of nested tables
    functions  reusable Column expressions (names, money text, ages, UTC days)
    operators  DataFrame-in, DataFrame-out jobs (reports, metrics, rules, ledgers)
    plans      whole jobs over a table folder: read, run operators, write outputs
    streaming  the change rules and ledgers as Structured Streaming queries
"""

__version__ = "0.1.0"
