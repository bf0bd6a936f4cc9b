"""Data quality checks for records that the report and the ledger would silently drop, duplicate or misinterpret."""
