SELECT * EXCLUDE (payload) FROM sales
