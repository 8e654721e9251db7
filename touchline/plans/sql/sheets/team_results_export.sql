SELECT * FROM exported_results
