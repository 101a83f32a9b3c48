-- with trimmed_customers as silver_customers
-- with trimmed_demographics as silver_demographics
-- with trimmed_locations as silver_locations
SELECT * FROM dim_customers
