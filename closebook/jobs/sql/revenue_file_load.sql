SELECT * FROM landed_revenue
