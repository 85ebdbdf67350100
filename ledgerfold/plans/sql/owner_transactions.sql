-- Every owner's rows, numbered by date and entry.
SELECT row_number() OVER (PARTITION BY owner_id ORDER BY trade_date NULLS LAST, txn_seq) AS line_no,
       * EXCLUDE (booked_at)
FROM finite_ledger
WHERE owner_id IS NOT NULL
