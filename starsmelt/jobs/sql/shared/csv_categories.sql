SELECT * EXCLUDE (layout) FROM extracted_categories WHERE layout = 'csv'
