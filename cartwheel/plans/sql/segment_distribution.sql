SELECT value_segment, count(*) AS customers,
               count(*) / (SELECT count(*) FROM customer_segmentation) AS share
        FROM customer_segmentation GROUP BY 1
