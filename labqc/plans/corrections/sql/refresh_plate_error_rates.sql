SELECT * FROM merged_rates
