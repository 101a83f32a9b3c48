WITH members(
    customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date
) AS (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status, gender, bdate, cst_create_date
    FROM prefer_source
)
SELECT * FROM members
