-- uses: delivery_dated_hits
SELECT * FROM delivery_dated_hits WHERE age_status IS NOT NULL
