-- with silver_customers_all_rows as silver_customers
-- with demographics_with_any_birthdate as silver_demographics
SELECT * FROM dim_customers
