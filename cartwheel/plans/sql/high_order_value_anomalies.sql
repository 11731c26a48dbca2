SELECT * FROM hov
