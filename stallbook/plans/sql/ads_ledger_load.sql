SELECT * FROM ad_ledger UNION ALL SELECT * FROM new_ad_increments
