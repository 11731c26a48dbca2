SELECT * FROM hq
