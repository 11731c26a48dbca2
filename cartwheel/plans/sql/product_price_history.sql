SELECT product_id, price, _load_timestamp AS valid_from,
               lead(_load_timestamp) OVER (PARTITION BY product_id ORDER BY _load_timestamp) AS valid_to
        FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY _load_timestamp) AS prev,
                     row_number() OVER (PARTITION BY product_id ORDER BY _load_timestamp) AS rn FROM inc_products)
        WHERE rn = 1 OR prev IS DISTINCT FROM price
