-- uses: clean_summaries
SELECT * FROM clean_summaries
