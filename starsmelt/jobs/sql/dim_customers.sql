SELECT row_number() OVER (ORDER BY
    customer_id, country NULLS FIRST, gender, birthdate NULLS FIRST, customer_number NULLS FIRST,
    first_name NULLS FIRST, last_name NULLS FIRST, marital_status, create_date NULLS FIRST
) AS customer_key, *
FROM rename_columns
