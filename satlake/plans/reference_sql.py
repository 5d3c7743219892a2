"""Reference SQL for the queries over the exported tables.

Plain SQL over views named after the tables (``prior_outputs``,
``prior_inputs``); tests run it in DuckDB and compare with the Spark results.
The block-file queries have no SQL form: their input must first be decoded
from the wire format.
"""

#: Outputs that carry value, all columns unchanged.
NONZERO_OUTPUTS = """
SELECT tx_hash, output_index, output_value, output_address
FROM prior_outputs
WHERE output_value <> 0
"""

#: Sum of input value and number of input rows per transaction.
INPUT_TOTALS = """
SELECT tx_hash, CAST(SUM(input_value) AS BIGINT) AS input_total, COUNT(*) AS input_rows
FROM prior_inputs
GROUP BY tx_hash
"""

#: Transactions whose distinct output rows exceed their distinct input rows.
OVERSPEND_TRANSACTIONS = """
WITH i AS (
  SELECT tx_hash, CAST(SUM(input_value) AS BIGINT) AS input_total
  FROM (SELECT DISTINCT * FROM prior_inputs) GROUP BY tx_hash
), o AS (
  SELECT tx_hash, CAST(SUM(output_value) AS BIGINT) AS output_total
  FROM (SELECT DISTINCT * FROM prior_outputs) GROUP BY tx_hash
)
SELECT i.tx_hash, input_total, output_total, output_total - input_total AS excess
FROM i JOIN o USING (tx_hash)
WHERE output_total > input_total
"""

#: Every input row paired with every positive output row of its transaction, pro rata.
FLOWS_FROM_EXPORTS = """
WITH s AS (
  SELECT tx_hash, SUM(input_value) AS total FROM prior_inputs GROUP BY tx_hash
)
SELECT i.input_address AS payer_address,
       o.output_address AS payee_address,
       CAST(i.input_value AS DOUBLE) * CAST(o.output_value AS DOUBLE) / CAST(s.total AS DOUBLE) AS value,
       i.tx_hash,
       i.time
FROM prior_inputs i
JOIN s USING (tx_hash)
JOIN prior_outputs o ON o.tx_hash = i.tx_hash
WHERE o.output_value > 0 AND s.total <> 0
"""
