"""ordermill: order-to-invoice data work on Spark DataFrames.

Web-shop order feeds are ingested (batch or streaming), matched to master
data, priced, numbered, allocated against stock and supply, turned into
customer messages and print-ready document rows, and reported on.
Every job is a plain function over DataFrames; ``ordermill.plans.jobs``
wires them to tables stored as Parquet under one folder.
"""

__all__ = ["rules"]
