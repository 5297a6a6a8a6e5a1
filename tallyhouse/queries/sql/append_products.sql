SELECT * FROM extended_products
