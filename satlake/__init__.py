"""satlake: Bitcoin ledger analytics on Spark DataFrames.

Raw blocks (one ``<height> <hex>`` text line per block) are decoded into typed
DataFrames of headers, transactions, inputs, outputs and witnesses; inputs are
linked to the outputs they spend, and each payment is shared among its payers
to give a payer-to-payee flow table.  Every step is a plain function from
DataFrames to a DataFrame, so Catalyst plans the whole chain and the same code
runs on one machine or a cluster.
"""

__version__ = "0.1.0"
