-- uses: dim_date_append
SELECT * EXCLUDE (added_in) FROM dim_date_append WHERE added_in IS NULL
