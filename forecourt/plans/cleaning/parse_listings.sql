-- The typed rows without their delivery details.
-- uses: typed_rows
SELECT * EXCLUDE (batch_date, crawled_at) FROM typed_rows
