SELECT * EXCLUDE (layout) FROM extracted_products WHERE layout = 'tsv'
