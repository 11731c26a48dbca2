SELECT * FROM hca
