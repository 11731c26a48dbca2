SELECT * FROM customer_segmentation
