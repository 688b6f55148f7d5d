SELECT * FROM ad_increment_backfill
