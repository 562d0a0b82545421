"""lendlens: commercial credit-risk analytics as Spark DataFrame jobs.

Statements, bureau pulls, bank months, ledgers and invoices become borrower
features and industry benchmarks; weight-of-evidence scorecards are fitted and
validated; eligibility, pricing and limit policy are applied; and final PDs,
downturn scenarios, expected loss and capital figures are produced.
"""

__version__ = "0.1.0"
