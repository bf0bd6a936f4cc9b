-- uses: rows_known_at_load
WITH headcount_snapshots AS (FROM rows_known_at_load)
SELECT * FROM ({movement_ledger})
