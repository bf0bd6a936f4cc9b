-- uses: accounting_months
SELECT s.* FROM headcount_snapshots s JOIN accounting_months m USING (period_name) WHERE s.insert_date <= m.loaded_at
