SELECT * FROM {problem_products} WHERE driver_rank <= 5
