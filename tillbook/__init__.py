"""tillbook: back-office ledger analytics on Spark.

A bakery-style back office keeps four tables -- a product catalogue, a stock
movement ledger, takings (sales entries) and expenses -- plus raw intakes of
requests that add to or change them.  This package turns those tables into
profit and loss, rankings, stock positions, audits, printable statements and
validated, guarded ingestion, as plain functions from DataFrames to DataFrames
that Catalyst can optimise end to end.

Layout:

* ``tillbook.sources``   -- typed readers and writers for the tables and intakes
* ``tillbook.functions`` -- column expressions: periods, parsing, formatting, text
* ``tillbook.operators`` -- the relational work (finance, stock, guard, audits, ...)
* ``tillbook.plans``     -- composed reports and the runnable jobs over a table folder
* ``tillbook.streaming`` -- always-current versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
