"""planledger: budgeting, consolidation and period-close analytics on Spark.

The package turns planning tables (fiscal calendar, chart of accounts, budgets
and their lines, a cost-center forest, allocation rules, journals and raw
imports) into the reports and postings a finance team needs: hierarchy
roll-ups, variance, consolidation with intercompany elimination, rule-driven
cost allocation, rolling forecasts, intercompany reconciliation, validated
bulk imports and period close.

Layout:

* ``sources``   - reading the planning tables, CSV uploads, remote databases.
* ``functions`` - column expressions shared by every operator (money, text,
  rounding, numbering).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - workflows that compose operators and write their results.
* ``streaming`` - Structured Streaming jobs over change feeds and imports.
* ``jobs``      - ready-to-run reports, each a function of (spark, data_dir).
"""

__version__ = "0.1.0"
