SELECT * FROM (VALUES
    ('DE', 'Germany'), ('US', 'United States'), ('USA', 'United States'), ('', 'n/a')
) AS aliases(alias, standard)
